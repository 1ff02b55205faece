WITH priced AS (
  SELECT strftime(event_time, '%Y-%m') AS order_month, unnest([user_segment, 'All']) AS user_segment,
         user_id, user_session, CAST(event_time AS DATE) AS day, price
  FROM seg WHERE event_type = 'purchase' AND price IS NOT NULL),
spent AS (
  SELECT order_month, user_segment, CAST(SUM(price) AS DECIMAL(28,2)) AS value
  FROM priced GROUP BY order_month, user_segment, user_id, user_session, day),
prices AS (SELECT order_month, user_segment, quantile_disc(price, 0.5) AS median_price FROM priced GROUP BY 1, 2)
SELECT order_month, user_segment, COUNT(*) AS orders, median_price, quantile_disc(value, 0.5) AS median_order_value,
       CAST(SUM(value) AS DOUBLE) / COUNT(*) AS mean_order_value
FROM spent JOIN prices USING (order_month, user_segment)
GROUP BY order_month, user_segment, median_price
