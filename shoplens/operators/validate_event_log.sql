WITH g AS (
  SELECT user_session, price, event_type, loaded_at, event_time, COUNT(*) AS k FROM shop_events
  GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, loaded_at),
c AS (
  SELECT SUM(k) FILTER (WHERE user_session IS NULL) AS null_session,
         SUM(k) FILTER (WHERE price <= 0) AS nonpositive_price,
         SUM(k) FILTER (WHERE price IS NULL) AS null_price,
         SUM(k) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS unknown_event_type,
         SUM(k) FILTER (WHERE loaded_at < event_time) AS loaded_before_event,
         SUM(k - 1) AS duplicate_row,
         SUM(k) AS total
  FROM g),
l AS (
  SELECT 1 AS o, 'null_session' AS rule, null_session AS n, total FROM c
  UNION ALL SELECT 2, 'nonpositive_price', nonpositive_price, total FROM c
  UNION ALL SELECT 3, 'null_price', null_price, total FROM c
  UNION ALL SELECT 4, 'unknown_event_type', unknown_event_type, total FROM c
  UNION ALL SELECT 5, 'loaded_before_event', loaded_before_event, total FROM c
  UNION ALL SELECT 6, 'duplicate_row', duplicate_row, total FROM c)
SELECT rule, CAST(COALESCE(n, 0) AS BIGINT) AS violating_rows, (CASE WHEN CAST(total AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COALESCE(n, 0) AS HUGEINT) + CAST(total AS HUGEINT)) // (2 * CAST(total AS HUGEINT))) / 100.0 END) AS violating_pct
FROM l ORDER BY o
