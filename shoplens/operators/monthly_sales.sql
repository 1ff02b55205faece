WITH p AS (SELECT *, CAST(year(event_time) AS INTEGER) AS y, CAST(month(event_time) AS INTEGER) AS m
           FROM members WHERE event_type = 'purchase'),
pos AS (SELECT y, m, price AS v,
         ROW_NUMBER() OVER (PARTITION BY y, m ORDER BY price) AS rn,
         COUNT(*) OVER (PARTITION BY y, m) AS n
  FROM p WHERE price IS NOT NULL)
SELECT y AS year, m AS month, CAST(COUNT(*) AS BIGINT) AS sales_volume,
       CAST(SUM(price) AS DECIMAL(28,2)) AS total_revenue,
       (CASE WHEN CAST((COUNT(price)) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((SUM(price)) * 100 AS HUGEINT) AS HUGEINT) + CAST((COUNT(price)) * 100 AS HUGEINT)) // (2 * CAST((COUNT(price)) * 100 AS HUGEINT))) / 100.0 END) AS avg_selling_price,
       (SELECT v FROM pos WHERE pos.y = p.y AND pos.m = p.m AND rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_selling_price
FROM p GROUP BY y, m ORDER BY y DESC, m DESC
