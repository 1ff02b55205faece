WITH target AS (SELECT * FROM seg WHERE user_segment = 'Silver'),
carts AS (
  SELECT user_id, product_id, MAX(event_time) AS carted_at FROM target WHERE event_type = 'cart' GROUP BY 1, 2),
hours AS (
  SELECT user_id, hour(event_time) AS h,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, hour(event_time)) AS place
  FROM target WHERE event_type = 'purchase' GROUP BY 1, 2)
SELECT user_id, product_id, carted_at,
       (SELECT MIN(price) FROM target t WHERE t.user_id = c.user_id AND t.product_id = c.product_id
          AND t.event_type = 'cart' AND t.event_time = c.carted_at) AS cart_price,
       latest_price, CAST(h AS INTEGER) AS send_hour
FROM carts c
LEFT JOIN (SELECT user_id, h FROM hours WHERE place = 1) USING (user_id)
LEFT JOIN (SELECT product_id, price AS latest_price,
                  ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY event_time DESC, price) AS place
           FROM clean WHERE price IS NOT NULL) p USING (product_id)
WHERE COALESCE(place, 1) = 1
  AND NOT EXISTS (SELECT 1 FROM target t WHERE t.user_id = c.user_id AND t.product_id = c.product_id
    AND ((t.event_type = 'remove_from_cart' AND t.event_time >= c.carted_at)
      OR (t.event_type = 'purchase' AND t.event_time >= c.carted_at - INTERVAL 120 SECOND)))
