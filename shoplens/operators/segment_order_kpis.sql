SELECT user_segment, CAST(COUNT(*) AS BIGINT) AS user_cnt,
       (CASE WHEN CAST((SUM(total_orders)) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((SUM(total_revenue)) * 100 AS HUGEINT) AS HUGEINT) + CAST((SUM(total_orders)) * 100 AS HUGEINT)) // (2 * CAST((SUM(total_orders)) * 100 AS HUGEINT))) / 100.0 END) AS aov,
       (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(total_orders) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS aof,
       (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10 * CAST(SUM(date_diff('day', last_purchase_date, (SELECT MAX(CAST(event_time AS DATE)) FROM seg))) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10.0 END) AS avg_recency,
       CAST(ROUND(AVG(CASE WHEN active_days > 1
                      THEN date_diff('day', first_purchase_date, last_purchase_date) / (active_days - 1.0) END)
                  + 1e-9, 1) AS DOUBLE) AS avg_purchase_cycle_days
FROM customer GROUP BY user_segment
ORDER BY CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END
