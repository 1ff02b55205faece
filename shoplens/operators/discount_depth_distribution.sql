WITH d AS (
  SELECT ROUND((w.total_avg_price - w.weekly_avg_price) / w.total_avg_price, 9) AS depth
  FROM seg s JOIN weekly w
    ON s.product_id = w.product_id AND CAST(date_trunc('week', CAST(s.event_time AS DATE)) AS DATE) = w.week_start_date
  WHERE s.event_type = 'purchase' AND s.price IS NOT NULL),
b AS (SELECT CASE WHEN depth <= 0 THEN 1 WHEN depth <= 0.15 THEN 2 WHEN depth <= 0.20 THEN 3 WHEN depth <= 0.30 THEN 4 ELSE 5 END AS bucket_order
      FROM d),
c AS (SELECT bucket_order, COUNT(*) AS purchase_count FROM b GROUP BY 1)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order,
       CASE bucket_order WHEN 1 THEN '<=0' WHEN 2 THEN '0-0.15' WHEN 3 THEN '0.15-0.20' WHEN 4 THEN '0.20-0.30' ELSE '>0.30' END AS depth_bucket,
       CAST(purchase_count AS BIGINT) AS purchase_count,
       (CASE WHEN CAST(SUM(purchase_count) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(purchase_count AS HUGEINT) + CAST(SUM(purchase_count) OVER () AS HUGEINT)) // (2 * CAST(SUM(purchase_count) OVER () AS HUGEINT))) / 100.0 END) AS purchase_pct,
       (CASE WHEN CAST(SUM(purchase_count) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(SUM(purchase_count) OVER (ORDER BY bucket_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HUGEINT) + CAST(SUM(purchase_count) OVER () AS HUGEINT)) // (2 * CAST(SUM(purchase_count) OVER () AS HUGEINT))) / 100.0 END) AS cumulative_pct
FROM c ORDER BY bucket_order
