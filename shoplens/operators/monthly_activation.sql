WITH months AS (
  SELECT DISTINCT user_segment, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month
  FROM seg),
firsts AS (
  SELECT user_id, user_segment, MIN(year(event_time) * 12 + month(event_time) - 1) AS fm FROM seg GROUP BY 1, 2),
counted AS (
  SELECT mo.year, mo.month, mo.user_segment,
         (SELECT COUNT(*) FROM firsts f WHERE f.user_segment = mo.user_segment
            AND f.fm <= mo.year * 12 + mo.month - 1) AS total_members,
         (SELECT COUNT(DISTINCT user_id) FROM seg s WHERE s.user_segment = mo.user_segment
            AND s.event_type = 'purchase' AND year(s.event_time) = mo.year AND month(s.event_time) = mo.month)
           AS active_buyers
  FROM months mo)
SELECT year, month, user_segment, CAST(total_members AS BIGINT) AS total_members,
       CAST(active_buyers AS BIGINT) AS active_buyers, (CASE WHEN CAST(total_members AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(active_buyers AS HUGEINT) + CAST(total_members AS HUGEINT)) // (2 * CAST(total_members AS HUGEINT))) / 100.0 END) AS active_rate_pct
FROM counted ORDER BY year, month, CASE user_segment WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END
