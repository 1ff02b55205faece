SELECT CAST(dow AS INTEGER) AS day_of_week,
       CASE dow WHEN 1 THEN 'Sun' WHEN 2 THEN 'Mon' WHEN 3 THEN 'Tue' WHEN 4 THEN 'Wed' WHEN 5 THEN 'Thu' WHEN 6 THEN 'Fri' ELSE 'Sat' END AS day_name,
       CAST(n AS BIGINT) AS purchase_count, (CASE WHEN CAST(SUM(n) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(n AS HUGEINT) + CAST(SUM(n) OVER () AS HUGEINT)) // (2 * CAST(SUM(n) OVER () AS HUGEINT))) / 100.0 END) AS purchase_pct
FROM (SELECT dayofweek(event_time) + 1 AS dow, COUNT(*) AS n FROM seg
      WHERE user_segment = 'Silver' AND event_type = 'purchase' GROUP BY 1)
ORDER BY purchase_count DESC, day_of_week
