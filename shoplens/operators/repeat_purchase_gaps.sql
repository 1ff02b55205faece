SELECT user_segment, CAST(gap_days AS INTEGER) AS gap_days, CAST(COUNT(*) AS BIGINT) AS gaps,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT user_id, user_segment,
             date_diff('day', LAG(order_date) OVER (PARTITION BY user_id, user_segment ORDER BY order_date), order_date)
               AS gap_days
      FROM (SELECT DISTINCT user_id, user_segment, order_date FROM orders))
WHERE gap_days IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
