SELECT CAST(dow AS INTEGER) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(SUM(bought) AS BIGINT) AS purchase_sessions, (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(SUM(bought) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS cvr
FROM (SELECT user_id, user_session, dayofweek(MIN(event_time)) + 1 AS dow,
             MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
      FROM seg WHERE user_segment = 'Silver' GROUP BY 1, 2)
GROUP BY dow ORDER BY dow
