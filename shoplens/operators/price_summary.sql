WITH pos AS (SELECT price AS v,
         ROW_NUMBER() OVER ( ORDER BY price) AS rn,
         COUNT(*) OVER () AS n
  FROM clean WHERE price IS NOT NULL)
SELECT CAST(COUNT(DISTINCT product_id) AS BIGINT) AS unique_products,
       (CASE WHEN CAST((COUNT(price)) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((SUM(price)) * 100 AS HUGEINT) AS HUGEINT) + CAST((COUNT(price)) * 100 AS HUGEINT)) // (2 * CAST((COUNT(price)) * 100 AS HUGEINT))) / 100.0 END) AS avg_price,
       (SELECT v FROM pos WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_price,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM clean
