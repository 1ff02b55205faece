SELECT event_date, CAST(SUM(k) AS BIGINT) AS total_rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(k) - COUNT(*) AS BIGINT) AS duplicate_rows
FROM (SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS k FROM shop_events
      GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, loaded_at)
GROUP BY 1 ORDER BY 1
