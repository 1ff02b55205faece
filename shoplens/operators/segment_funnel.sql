SELECT user_segment, v AS view_sessions, c AS cart_sessions, p AS purchase_sessions,
       (CASE WHEN CAST(v AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(c AS HUGEINT) + CAST(v AS HUGEINT)) // (2 * CAST(v AS HUGEINT))) / 100.0 END) AS atc_rate, (CASE WHEN CAST(c AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(p AS HUGEINT) + CAST(c AS HUGEINT)) // (2 * CAST(c AS HUGEINT))) / 100.0 END) AS purchase_rate, (CASE WHEN CAST(n AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(p AS HUGEINT) + CAST(n AS HUGEINT)) // (2 * CAST(n AS HUGEINT))) / 100.0 END) AS cvr
FROM (SELECT user_segment, CAST(SUM(saw_view) AS BIGINT) AS v, CAST(SUM(saw_cart) AS BIGINT) AS c,
             CAST(SUM(saw_purchase) AS BIGINT) AS p, COUNT(*) AS n
      FROM (SELECT user_segment, user_session, CAST(MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS INTEGER) AS saw_view,
       CAST(MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS INTEGER) AS saw_cart,
       CAST(MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS saw_purchase FROM seg GROUP BY 1, 2) GROUP BY 1)
ORDER BY CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END
