SELECT product_id, view_rows, cart_rows, purchase_rows, viewers, buyers, (CASE WHEN CAST(viewers AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(buyers AS HUGEINT) + CAST(viewers AS HUGEINT)) // (2 * CAST(viewers AS HUGEINT))) / 100.0 END) AS buyer_rate_pct
FROM (SELECT product_id,
             CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_rows,
             CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS cart_rows,
             CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_rows,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS BIGINT) AS viewers,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS BIGINT) AS buyers
      FROM clean GROUP BY product_id)
