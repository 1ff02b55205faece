SELECT date_trunc('hour', event_time) AS window_start, event_type, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue
FROM feed_events GROUP BY 1, 2
