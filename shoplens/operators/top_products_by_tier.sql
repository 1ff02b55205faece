SELECT user_segment, CAST(rk AS INTEGER) AS rank, product_id, revenue, units
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_segment ORDER BY revenue DESC, product_id) AS rk
      FROM (SELECT user_segment, product_id, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue,
                   CAST(COUNT(*) AS BIGINT) AS units
            FROM seg WHERE event_type = 'purchase' GROUP BY 1, 2))
WHERE rk <= 10 ORDER BY CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END, rk
