WITH rev AS (SELECT user_segment, user_count, (CASE WHEN CAST(SUM(user_count) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(user_count AS HUGEINT) + CAST(SUM(user_count) OVER () AS HUGEINT)) // (2 * CAST(SUM(user_count) OVER () AS HUGEINT))) / 100.0 END) AS user_ratio_pct,
       total_sales_volume, total_revenue,
       (CASE WHEN CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((SUM(total_revenue) OVER ()) * 100 AS HUGEINT) AS HUGEINT))) / 100.0 END) AS revenue_contribution_pct,
       (CASE WHEN CAST((user_count) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((total_revenue) * 100 AS HUGEINT) AS HUGEINT) + CAST((user_count) * 100 AS HUGEINT)) // (2 * CAST((user_count) * 100 AS HUGEINT))) / 100.0 END) AS arpu
FROM (SELECT user_segment, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_sales_volume,
             CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS total_revenue
      FROM seg GROUP BY user_segment)
),
kpi AS (SELECT user_segment, CAST(COUNT(*) AS BIGINT) AS user_cnt,
       (CASE WHEN CAST((SUM(total_orders)) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((SUM(total_revenue)) * 100 AS HUGEINT) AS HUGEINT) + CAST((SUM(total_orders)) * 100 AS HUGEINT)) // (2 * CAST((SUM(total_orders)) * 100 AS HUGEINT))) / 100.0 END) AS aov,
       (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(total_orders) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS aof,
       (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10 * CAST(SUM(date_diff('day', last_purchase_date, (SELECT MAX(CAST(event_time AS DATE)) FROM seg))) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10.0 END) AS avg_recency,
       CAST(ROUND(AVG(CASE WHEN active_days > 1
                      THEN date_diff('day', first_purchase_date, last_purchase_date) / (active_days - 1.0) END)
                  + 1e-9, 1) AS DOUBLE) AS avg_purchase_cycle_days
FROM customer GROUP BY user_segment),
j AS (SELECT r.user_segment, r.user_ratio_pct, r.revenue_contribution_pct, k.aov, k.aof, k.avg_recency,
             CASE r.user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END AS o
      FROM rev r LEFT JOIN kpi k ON r.user_segment = k.user_segment),
g AS (SELECT *, MAX(CASE WHEN user_segment = 'Gold' THEN aov END) OVER () AS gaov,
             MAX(CASE WHEN user_segment = 'Gold' THEN aof END) OVER () AS gaof FROM j)
SELECT user_segment, user_ratio_pct, revenue_contribution_pct,
       ROUND(SUM(revenue_contribution_pct) OVER (ORDER BY o, user_segment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
         AS cumulative_revenue_pct,
       aov, aof, avg_recency,
       CASE WHEN gaov <> 0 THEN (CASE WHEN (CAST(ROUND((gaov - aov) * 100) AS HUGEINT)) < 0 THEN -(CASE WHEN CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(-(CAST(ROUND((gaov - aov) * 100) AS HUGEINT)) AS HUGEINT) + CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT))) / 100.0 END) ELSE (CASE WHEN CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST(ROUND((gaov - aov) * 100) AS HUGEINT) AS HUGEINT) + CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST(ROUND(gaov * 100) AS HUGEINT) AS HUGEINT))) / 100.0 END) END) END AS aov_gap_pct,
       CASE WHEN gaof <> 0 THEN (CASE WHEN (CAST(ROUND((gaof - aof) * 100) AS HUGEINT)) < 0 THEN -(CASE WHEN CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(-(CAST(ROUND((gaof - aof) * 100) AS HUGEINT)) AS HUGEINT) + CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT))) / 100.0 END) ELSE (CASE WHEN CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST(ROUND((gaof - aof) * 100) AS HUGEINT) AS HUGEINT) + CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST(ROUND(gaof * 100) AS HUGEINT) AS HUGEINT))) / 100.0 END) END) END AS aof_gap_pct
FROM g ORDER BY o
