SELECT (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(v) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS avg_view_sessions_before_purchase
FROM (SELECT user_id, product_id, COUNT(DISTINCT CASE WHEN event_type = 'view' THEN user_session END) AS v,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS b
      FROM seg WHERE user_segment = 'Silver' GROUP BY 1, 2)
WHERE b > 0
