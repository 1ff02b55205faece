SELECT user_session, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count, CAST(COUNT(*) AS BIGINT) AS row_count,
       MIN(event_time) AS first_time, MAX(event_time) AS last_time
FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT user_id) >= 2
