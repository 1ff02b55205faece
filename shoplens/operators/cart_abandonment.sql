SELECT user_segment, week_start_date, CAST(COUNT(*) AS BIGINT) AS cart_sessions,
       CAST(COUNT(*) FILTER (WHERE bought = 0) AS BIGINT) AS abandoned_sessions,
       (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COUNT(*) FILTER (WHERE bought = 0) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS abandonment_pct
FROM (SELECT user_segment, user_session, CAST(date_trunc('week', CAST(MIN(event_time) AS DATE)) AS DATE) AS week_start_date,
             MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS carted,
             MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
      FROM seg GROUP BY 1, 2)
WHERE carted = 1 GROUP BY 1, 2 ORDER BY CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END, week_start_date
