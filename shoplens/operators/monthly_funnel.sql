SELECT year, month, user_segment, (CASE WHEN CAST(v AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(c AS HUGEINT) + CAST(v AS HUGEINT)) // (2 * CAST(v AS HUGEINT))) / 100.0 END) AS view_to_atc_pct, (CASE WHEN CAST(c AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(p AS HUGEINT) + CAST(c AS HUGEINT)) // (2 * CAST(c AS HUGEINT))) / 100.0 END) AS atc_to_purchase_pct,
       (CASE WHEN CAST(v AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(p AS HUGEINT) + CAST(v AS HUGEINT)) // (2 * CAST(v AS HUGEINT))) / 100.0 END) AS session_cvr_pct
FROM (SELECT year, month, user_segment, SUM(saw_view) AS v, SUM(saw_cart) AS c, SUM(saw_purchase) AS p
      FROM (SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
                   user_segment, user_session, CAST(MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS INTEGER) AS saw_view,
       CAST(MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS INTEGER) AS saw_cart,
       CAST(MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS saw_purchase
            FROM seg GROUP BY 1, 2, 3, 4)
      GROUP BY 1, 2, 3)
ORDER BY year DESC, month DESC, CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END
