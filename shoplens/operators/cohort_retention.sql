WITH act AS (SELECT DISTINCT user_id, year(event_time) * 12 + month(event_time) - 1 AS m
             FROM clean WHERE event_type = 'purchase'),
coh AS (SELECT user_id, MIN(m) AS c FROM act GROUP BY user_id),
size AS (SELECT c, COUNT(*) AS cohort_size FROM coh GROUP BY c)
SELECT printf('%04d-%02d', CAST(a.c // 12 AS INTEGER), CAST(a.c % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(a.off AS INTEGER) AS month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.n AS BIGINT) AS active_buyers, (CASE WHEN CAST(s.cohort_size AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(a.n AS HUGEINT) + CAST(s.cohort_size AS HUGEINT)) // (2 * CAST(s.cohort_size AS HUGEINT))) / 100.0 END) AS retention_pct
FROM (SELECT coh.c, act.m - coh.c AS off, COUNT(*) AS n FROM act JOIN coh USING (user_id) GROUP BY 1, 2) a
JOIN size s ON a.c = s.c ORDER BY 1, 2
