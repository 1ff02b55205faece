SELECT user_segment, user_count, (CASE WHEN CAST(SUM(user_count) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(user_count AS HUGEINT) + CAST(SUM(user_count) OVER () AS HUGEINT)) // (2 * CAST(SUM(user_count) OVER () AS HUGEINT))) / 100.0 END) AS user_ratio_pct,
       total_sales_volume, total_revenue,
       (CASE WHEN CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT))) / 100.0 END) AS revenue_contribution_pct,
       (CASE WHEN CAST((user_count) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) + CAST((user_count) * 100 AS HUGEINT)) // (2 * CAST((user_count) * 100 AS HUGEINT))) / 100.0 END) AS arpu
FROM (SELECT user_segment, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_sales_volume,
             CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS total_revenue
      FROM seg GROUP BY user_segment)
ORDER BY total_revenue DESC
