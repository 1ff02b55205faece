WITH p AS (SELECT product_id, price, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY price) AS rn,
                  COUNT(*) OVER (PARTITION BY product_id) AS n
           FROM clean WHERE event_type = 'purchase' AND price IS NOT NULL)
SELECT product_id, CAST(MAX(n) AS BIGINT) AS purchases,
       MAX(CASE WHEN rn = GREATEST(1, CAST(ceil(0.25 * n) AS BIGINT)) THEN price END) AS p25,
       MAX(CASE WHEN rn = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN price END) AS p50,
       MAX(CASE WHEN rn = GREATEST(1, CAST(ceil(0.75 * n) AS BIGINT)) THEN price END) AS p75
FROM p GROUP BY product_id
