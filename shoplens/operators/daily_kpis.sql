SELECT CAST(event_time AS DATE) AS event_date, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users, CAST(COUNT(DISTINCT user_session) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS BIGINT) AS buyers
FROM clean GROUP BY 1 ORDER BY 1
