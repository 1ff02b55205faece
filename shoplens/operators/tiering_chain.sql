WITH clean AS (
  SELECT *, CAST(event_time AS DATE) AS event_date
  FROM shop_events
  WHERE user_session IS NOT NULL
    AND user_session NOT IN (
      SELECT user_session FROM shop_events WHERE price <= 0 AND user_session IS NOT NULL)
),
members AS (
  SELECT * FROM clean
  WHERE user_id IN (
    SELECT user_id FROM clean WHERE event_type = 'purchase' GROUP BY user_id HAVING COUNT(*) >= 2)
),
metrics AS (
  SELECT user_id,
         CAST(date_diff('day', MAX(CAST(event_time AS DATE)),
                        (SELECT MAX(CAST(event_time AS DATE)) FROM members)) AS INTEGER) AS recency,
         CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS monetary
  FROM members GROUP BY user_id
),
scores AS (
  SELECT *,
         CAST(NTILE(5) OVER (ORDER BY recency DESC, user_id) AS INTEGER) AS r_score,
         CAST(NTILE(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
         CAST(NTILE(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m_score
  FROM metrics
),
weighted AS (
  SELECT *, CAST(2 * r_score + 4 * f_score + 4 * m_score AS INTEGER) AS weighted_score FROM scores
),
ranked AS (
  SELECT *, CAST(PERCENT_RANK() OVER (ORDER BY weighted_score DESC) AS DOUBLE) AS score_rank FROM weighted
),
tiers AS (
  SELECT *, CASE WHEN score_rank <= 0.10 THEN 'Gold' WHEN score_rank <= 0.40 THEN 'Silver' ELSE 'Bronze' END
            AS user_segment
  FROM ranked
),
seg AS (
  SELECT m.*, t.r_score, t.f_score, t.m_score, t.weighted_score, t.user_segment
  FROM members m JOIN tiers t ON m.user_id = t.user_id
),
orders AS (
  SELECT user_id, user_segment, user_session, CAST(event_time AS DATE) AS order_date,
         CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS order_amount
  FROM seg WHERE event_type = 'purchase'
  GROUP BY 1, 2, 3, 4
),
customer AS (
  SELECT user_id, user_segment,
         CAST(SUM(order_amount) AS DECIMAL(28,2)) AS total_revenue,
         CAST(COUNT(*) AS BIGINT) AS total_orders,
         CAST(COUNT(DISTINCT order_date) AS BIGINT) AS active_days,
         MIN(order_date) AS first_purchase_date,
         MAX(order_date) AS last_purchase_date
  FROM orders GROUP BY 1, 2
),
weekly AS (
  SELECT product_id, week_start_date, weekly_avg_price,
         AVG(weekly_avg_price) OVER (PARTITION BY product_id) AS total_avg_price
  FROM (
    SELECT product_id, CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start_date,
           CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS weekly_avg_price
    FROM seg WHERE event_type = 'purchase' GROUP BY 1, 2)
),
leaders AS (
  SELECT product_id, week_start_date, weekly_avg_price, total_avg_price,
         (total_avg_price - weekly_avg_price) / total_avg_price AS discount_depth
  FROM weekly
  WHERE total_avg_price > 0 AND (total_avg_price - weekly_avg_price) / total_avg_price >= 0.30
),
baskets AS (
  SELECT user_session,
         CAST(date_trunc('week', CAST(MIN(event_time) AS DATE)) AS DATE) AS week_start_date,
         CAST(COUNT(DISTINCT product_id) AS BIGINT) AS items_in_basket,
         CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS session_revenue,
         list_sort(list(DISTINCT product_id)) AS product_list
  FROM seg WHERE event_type = 'purchase' GROUP BY user_session
),
flagged AS (
  SELECT b.user_session, b.week_start_date, b.items_in_basket, b.session_revenue, p.user_segment,
         EXISTS (SELECT 1 FROM leaders l
                 WHERE l.week_start_date = b.week_start_date AND list_contains(b.product_list, l.product_id))
           AS has_loss_leader
  FROM baskets b JOIN (SELECT DISTINCT user_session, user_segment FROM seg) p ON b.user_session = p.user_session
)
