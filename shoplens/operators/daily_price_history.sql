SELECT CAST(event_time AS DATE) AS event_date, price, CAST(COUNT(*) AS BIGINT) AS event_count,
       array_to_string(list_sort(list(DISTINCT event_type)), ', ') AS event_types
FROM clean WHERE product_id = 4100003
GROUP BY 1, 2 ORDER BY 1, 2
