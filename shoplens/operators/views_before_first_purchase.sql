WITH f AS (SELECT user_id, product_id, MIN(event_time) AS fp FROM seg
           WHERE user_segment = 'Silver' AND event_type = 'purchase' GROUP BY 1, 2),
v AS (SELECT f.user_id, f.product_id,
             (SELECT COUNT(DISTINCT s.user_session) FROM seg s
              WHERE s.user_segment = 'Silver' AND s.event_type = 'view' AND s.user_id = f.user_id AND s.product_id = f.product_id
                AND s.event_time < f.fp) AS n
      FROM f)
SELECT (CASE WHEN CAST(COUNT(*) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(n) AS HUGEINT) + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 100.0 END) AS avg_view_sessions_before_first_purchase FROM v
