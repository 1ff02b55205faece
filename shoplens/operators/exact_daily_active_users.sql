SELECT CAST(event_time AS DATE) AS event_date, event_type, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS approx_users
FROM shop_events GROUP BY 1, 2
