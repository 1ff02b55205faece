WITH carts AS (
  SELECT user_session, product_id, MIN(event_time) AS first_cart FROM feed_events
  WHERE user_session IS NOT NULL AND event_type = 'cart' GROUP BY 1, 2),
buys AS (
  SELECT c.user_session, c.product_id, c.first_cart, MIN(e.event_time) AS first_purchase
  FROM carts c JOIN feed_events e
    ON e.user_session = c.user_session AND e.product_id = c.product_id AND e.event_type = 'purchase'
   AND e.event_time >= c.first_cart
  GROUP BY 1, 2, 3)
SELECT b.user_session, b.product_id,
       (SELECT MIN(e.user_id) FROM feed_events e WHERE e.user_session = b.user_session AND e.product_id = b.product_id
          AND e.event_type = 'purchase' AND e.event_time = b.first_purchase) AS user_id,
       b.first_cart, b.first_purchase, CAST(date_sub('minute', b.first_cart, b.first_purchase) AS BIGINT) AS minutes
FROM buys b WHERE date_sub('microsecond', b.first_cart, b.first_purchase) <= 86400000000
