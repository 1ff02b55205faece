SELECT top_category, v AS view_sessions, c AS cart_sessions, p AS purchase_sessions,
       (CASE WHEN CAST(v AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(p AS HUGEINT) + CAST(v AS HUGEINT)) // (2 * CAST(v AS HUGEINT))) / 100.0 END) AS purchase_per_view_pct
FROM (SELECT CASE WHEN category_code IS NULL OR category_code = '' THEN 'unknown' ELSE split_part(category_code, '.', 1) END AS top_category,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'view' THEN user_session END) AS BIGINT) AS v,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'cart' THEN user_session END) AS BIGINT) AS c,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_session END) AS BIGINT) AS p
      FROM clean GROUP BY 1)
ORDER BY top_category
