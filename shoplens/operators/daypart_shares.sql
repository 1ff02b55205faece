WITH w AS (SELECT * FROM (VALUES ('09-14', 9, 14), ('09-13', 9, 13), ('17-20', 17, 20)) t(daypart, lo, hi)),
rows AS (SELECT event_type, hour(event_time) AS h FROM seg WHERE user_segment = 'Silver' AND dayofweek(event_time) BETWEEN 1 AND 5),
tot AS (SELECT event_type, COUNT(*) AS total FROM rows GROUP BY 1),
inside AS (SELECT w.daypart, rows.event_type, COUNT(*) AS n FROM rows JOIN w ON rows.h >= w.lo AND rows.h < w.hi GROUP BY 1, 2)
SELECT i.daypart, i.event_type, CAST(i.n AS BIGINT) AS event_count, (CASE WHEN CAST(t.total AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(i.n AS HUGEINT) + CAST(t.total AS HUGEINT)) // (2 * CAST(t.total AS HUGEINT))) / 100.0 END) AS share_pct
FROM inside i JOIN tot t ON i.event_type = t.event_type ORDER BY 1, 2
