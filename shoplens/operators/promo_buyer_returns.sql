WITH dated AS (
  SELECT user_id, user_segment, user_session, MAX(order_date) AS day FROM orders GROUP BY 1, 2, 3),
firsts AS (
  SELECT d.user_id, d.user_segment, f.has_loss_leader, MIN(d.day) AS day
  FROM dated d JOIN flagged f ON f.user_session = d.user_session AND f.user_segment = d.user_segment
  GROUP BY 1, 2, 3),
followed AS (
  SELECT *, (SELECT COUNT(*) FROM orders o WHERE o.user_id = f.user_id AND o.order_date > f.day AND o.order_date <= f.day + 30) AS n
  FROM firsts f WHERE day + 30 <= (SELECT MAX(CAST(event_time AS DATE)) FROM seg))
SELECT user_segment, has_loss_leader, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n > 0) AS returned,
       100.0 * COUNT(*) FILTER (WHERE n > 0) / COUNT(*) AS return_rate_pct, AVG(n) AS avg_followup_orders
FROM followed GROUP BY 1, 2
