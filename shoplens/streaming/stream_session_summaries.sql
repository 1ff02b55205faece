SELECT user_session, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count, MIN(event_time) AS session_start,
       MAX(event_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS revenue
FROM feed_events WHERE user_session IS NOT NULL GROUP BY 1
