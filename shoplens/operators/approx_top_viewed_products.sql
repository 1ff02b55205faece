SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, CAST(n AS BIGINT) AS approx_views
FROM (SELECT product_id, COUNT(*) AS n FROM shop_events WHERE event_type = 'view' GROUP BY 1)
ORDER BY n DESC, product_id LIMIT 20
