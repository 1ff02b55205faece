SELECT user_segment, user_session,
       CAST(MAX(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS INTEGER) AS saw_view,
       CAST(MAX(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS INTEGER) AS saw_cart,
       CAST(MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS saw_purchase
FROM seg WHERE user_session IS NOT NULL GROUP BY 1, 2
