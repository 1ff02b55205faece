SELECT CAST(h AS INTEGER) AS hour_of_day, CAST(v AS BIGINT) AS view_count, (CASE WHEN CAST(SUM(v) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(v AS HUGEINT) + CAST(SUM(v) OVER () AS HUGEINT)) // (2 * CAST(SUM(v) OVER () AS HUGEINT))) / 100.0 END) AS view_pct,
       CAST(c AS BIGINT) AS atc_count, (CASE WHEN CAST(SUM(c) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(c AS HUGEINT) + CAST(SUM(c) OVER () AS HUGEINT)) // (2 * CAST(SUM(c) OVER () AS HUGEINT))) / 100.0 END) AS atc_pct
FROM (SELECT hour(event_time) AS h, COUNT(*) FILTER (WHERE event_type = 'view') AS v,
             COUNT(*) FILTER (WHERE event_type = 'cart') AS c
      FROM seg WHERE user_segment = 'Silver' AND event_type IN ('view', 'cart') AND dayofweek(event_time) BETWEEN 1 AND 5 GROUP BY 1)
ORDER BY atc_count DESC, hour_of_day
