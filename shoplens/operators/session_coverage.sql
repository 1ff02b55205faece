SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS total_users,
       CAST(COUNT(DISTINCT CASE WHEN user_session IS NULL THEN user_id END) AS BIGINT) AS users_with_no_session
FROM shop_events
