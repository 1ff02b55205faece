SELECT user_id, MIN(event_time) AS window_start, MAX(event_time) + INTERVAL 30 MINUTE AS window_end,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT *, SUM(new) OVER (PARTITION BY user_id ORDER BY event_time, new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
      FROM (SELECT *, CASE WHEN prev IS NULL OR date_sub('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END AS new
            FROM (SELECT *, LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM feed_events)))
GROUP BY user_id, w
