WITH basket_items AS (
  SELECT DISTINCT user_session, product_id FROM clean
  WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
basket_total AS (SELECT CAST(COUNT(DISTINCT user_session) AS DOUBLE) AS b FROM basket_items),
item_baskets AS (SELECT product_id, CAST(COUNT(*) AS DOUBLE) AS n FROM basket_items GROUP BY product_id),
pair_counts AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_baskets
  FROM basket_items x JOIN basket_items y ON x.user_session = y.user_session AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 10
)
SELECT p.product_a, p.product_b, CAST(p.pair_baskets AS BIGINT) AS pair_baskets,
       p.pair_baskets / t.b AS support,
       p.pair_baskets / ia.n AS confidence_a_b,
       p.pair_baskets / ib.n AS confidence_b_a,
       (p.pair_baskets / t.b) / ((ia.n / t.b) * (ib.n / t.b)) AS lift
FROM pair_counts p
CROSS JOIN basket_total t
JOIN item_baskets ia ON ia.product_id = p.product_a
JOIN item_baskets ib ON ib.product_id = p.product_b
