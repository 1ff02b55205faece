WITH items AS (
  SELECT b.user_session, p.product_id, l.product_id IS NOT NULL AS promoted
  FROM baskets b, unnest(b.product_list) AS p(product_id)
  LEFT JOIN leaders l ON l.product_id = p.product_id AND l.week_start_date = b.week_start_date),
marked AS (SELECT *, bool_or(promoted) OVER (PARTITION BY user_session) AS promo FROM items),
singles AS (
  SELECT product_id, CAST(COUNT(*) AS DOUBLE) AS n, CAST(COUNT(*) FILTER (WHERE promo) AS DOUBLE) AS np
  FROM marked GROUP BY product_id),
totals AS (SELECT COUNT(*) AS n, (SELECT COUNT(DISTINCT user_session) FROM marked WHERE promo) AS np FROM baskets),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_baskets,
         COUNT(*) FILTER (WHERE x.promo) AS promo_pair_baskets, COUNT(*) FILTER (WHERE x.promoted) AS a_promoted_baskets,
         COUNT(*) FILTER (WHERE y.promoted) AS b_promoted_baskets
  FROM marked x JOIN marked y ON x.user_session = y.user_session AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT p.*, pair_baskets * t.n / (a.n * b.n) AS lift,
       promo_pair_baskets * t.np / NULLIF(a.np * b.np, 0) AS promo_lift,
       (promo_pair_baskets * t.np / NULLIF(a.np * b.np, 0)) / (pair_baskets * t.n / (a.n * b.n)) AS lift_ratio
FROM pairs p CROSS JOIN totals t
JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
