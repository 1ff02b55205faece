SELECT event_type, price_status, CAST(event_count AS BIGINT) AS event_count,
       (CASE WHEN CAST(type_rows AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(event_count AS HUGEINT) + CAST(type_rows AS HUGEINT)) // (2 * CAST(type_rows AS HUGEINT))) / 100.0 END) AS type_ratio_pct, min_price, max_price
FROM (
  SELECT *, SUM(event_count) OVER (PARTITION BY event_type) AS type_rows
  FROM (
    SELECT event_type,
           CASE WHEN price < 0 THEN 'Negative' WHEN price = 0 THEN 'Zero' ELSE 'Positive' END AS price_status,
           COUNT(*) AS event_count, MIN(price) AS min_price, MAX(price) AS max_price
    FROM shop_events GROUP BY 1, 2))
ORDER BY 1, 2
