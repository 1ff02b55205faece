WITH g AS (
  SELECT date_sub('minute', c, p) AS gap
  FROM (SELECT user_id, user_session, MIN(CASE WHEN event_type = 'cart' THEN event_time END) AS c,
               MIN(CASE WHEN event_type = 'purchase' THEN event_time END) AS p
        FROM seg WHERE user_segment = 'Silver' GROUP BY 1, 2)
  WHERE c IS NOT NULL AND p IS NOT NULL),
b AS (SELECT CASE WHEN gap <= 60 THEN 1 WHEN gap <= 120 THEN 2 WHEN gap <= 180 THEN 3 WHEN gap <= 360 THEN 4
                  WHEN gap <= 720 THEN 5 WHEN gap <= 1440 THEN 6 WHEN gap <= 2880 THEN 7 WHEN gap <= 4320 THEN 8 ELSE 9 END AS o
      FROM g)
SELECT CASE o WHEN 1 THEN '0-1 Hour' WHEN 2 THEN '1-2 Hours' WHEN 3 THEN '2-3 Hours' WHEN 4 THEN '3-6 Hours'
              WHEN 5 THEN '6-12 Hours' WHEN 6 THEN '12-24 Hours' WHEN 7 THEN '1-2 Days' WHEN 8 THEN '2-3 Days'
              ELSE 'Over 3 Days' END AS gap_bucket,
       CAST(n AS BIGINT) AS purchase_count, (CASE WHEN CAST(SUM(n) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(n AS HUGEINT) + CAST(SUM(n) OVER () AS HUGEINT)) // (2 * CAST(SUM(n) OVER () AS HUGEINT))) / 100.0 END) AS percentage
FROM (SELECT o, COUNT(*) AS n FROM b GROUP BY o) ORDER BY o
