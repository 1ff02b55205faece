WITH g AS (
  SELECT date_sub('hour', c, p) AS hrs
  FROM (SELECT user_id, user_session, product_id, MIN(CASE WHEN event_type = 'cart' THEN event_time END) AS c,
               MIN(CASE WHEN event_type = 'purchase' THEN event_time END) AS p
        FROM seg WHERE user_segment = 'Silver' GROUP BY 1, 2, 3)
  WHERE c IS NOT NULL AND p IS NOT NULL AND p >= c),
b AS (SELECT CASE WHEN hrs <= 0 THEN 1 WHEN hrs <= 3 THEN 2 WHEN hrs <= 6 THEN 3 WHEN hrs <= 12 THEN 4 ELSE 5 END AS o FROM g)
SELECT CASE o WHEN 1 THEN 'Within 1 Hour' WHEN 2 THEN '1-3 Hours' WHEN 3 THEN '4-6 Hours' WHEN 4 THEN '7-12 Hours'
              ELSE 'Over 12 Hours' END AS time_bucket,
       CAST(n AS BIGINT) AS count, (CASE WHEN CAST(SUM(n) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(n AS HUGEINT) + CAST(SUM(n) OVER () AS HUGEINT)) // (2 * CAST(SUM(n) OVER () AS HUGEINT))) / 100.0 END) AS percentage
FROM (SELECT o, COUNT(*) AS n FROM b GROUP BY o) ORDER BY o
