SELECT year, month, user_segment, units, revenue, buyers,
       (CASE WHEN CAST(CAST((SUM(revenue) OVER (PARTITION BY year, month)) * 100 AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST((revenue) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((SUM(revenue) OVER (PARTITION BY year, month)) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((SUM(revenue) OVER (PARTITION BY year, month)) * 100 AS HUGEINT) AS HUGEINT))) / 100.0 END) AS revenue_share_pct
FROM (SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, user_segment,
             CAST(COUNT(*) AS BIGINT) AS units, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue,
             CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers
      FROM seg WHERE event_type = 'purchase' GROUP BY 1, 2, 3)
ORDER BY year, month, CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END
