SELECT CAST(h AS INTEGER) AS hour_of_day, CAST(n AS BIGINT) AS purchase_count,
       (CASE WHEN CAST(SUM(n) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(n AS HUGEINT) + CAST(SUM(n) OVER () AS HUGEINT)) // (2 * CAST(SUM(n) OVER () AS HUGEINT))) / 100.0 END) AS purchase_pct, CAST(u AS BIGINT) AS unique_buyers, total_revenue
FROM (SELECT hour(event_time) AS h, COUNT(*) AS n, COUNT(DISTINCT user_id) AS u,
             CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS total_revenue
      FROM seg WHERE user_segment = 'Silver' AND event_type = 'purchase' AND dayofweek(event_time) BETWEEN 1 AND 5 GROUP BY 1)
ORDER BY purchase_count DESC, hour_of_day
