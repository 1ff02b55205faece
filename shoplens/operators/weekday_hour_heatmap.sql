SELECT user_segment, CAST(dow AS INTEGER) AS day_of_week, CAST(h AS INTEGER) AS hour_of_day,
       CAST(n AS BIGINT) AS purchase_count, (CASE WHEN CAST(SUM(n) OVER (PARTITION BY user_segment) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(n AS HUGEINT) + CAST(SUM(n) OVER (PARTITION BY user_segment) AS HUGEINT)) // (2 * CAST(SUM(n) OVER (PARTITION BY user_segment) AS HUGEINT))) / 100.0 END) AS tier_share_pct
FROM (SELECT user_segment, dayofweek(event_time) + 1 AS dow, hour(event_time) AS h, COUNT(*) AS n
      FROM seg WHERE event_type = 'purchase' GROUP BY 1, 2, 3)
