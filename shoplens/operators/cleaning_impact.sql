SELECT CAST(t AS BIGINT) AS total_sessions, CAST(c AS BIGINT) AS cleaned_sessions,
       CAST(t - c AS BIGINT) AS removed_sessions, (CASE WHEN CAST(t AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(t - c AS HUGEINT) + CAST(t AS HUGEINT)) // (2 * CAST(t AS HUGEINT))) / 100.0 END) AS removal_pct
FROM (SELECT (SELECT COUNT(DISTINCT user_session) FROM shop_events) AS t,
             (SELECT COUNT(DISTINCT user_session) FROM clean) AS c)
