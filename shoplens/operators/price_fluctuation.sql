SELECT product_id, min_price, max_price, CAST(price_count AS BIGINT) AS price_count,
       CAST(max_price - min_price AS DECIMAL(18,2)) AS price_gap,
       (CASE WHEN CAST(CAST((min_price) * 100 AS HUGEINT) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(CAST((max_price - min_price) * 100 AS HUGEINT) AS HUGEINT) + CAST(CAST((min_price) * 100 AS HUGEINT) AS HUGEINT)) // (2 * CAST(CAST((min_price) * 100 AS HUGEINT) AS HUGEINT))) / 100.0 END) AS fluctuation_pct
FROM (SELECT product_id, MIN(price) AS min_price, MAX(price) AS max_price, COUNT(DISTINCT price) AS price_count
      FROM clean WHERE price IS NOT NULL GROUP BY product_id HAVING COUNT(DISTINCT price) > 1)
ORDER BY fluctuation_pct DESC NULLS LAST, product_id
LIMIT 100
