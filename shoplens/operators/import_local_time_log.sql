SELECT event_time - to_hours(CASE WHEN event_time >= TIMESTAMP '2019-11-10 03:00:00'
                                   AND event_time < TIMESTAMP '2020-01-12 03:00:00' THEN 13 ELSE 12 END) AS event_time,
       event_type, product_id, category_id, category_code, brand, price, user_id, user_session, loaded_at,
       event_time AS local_time,
       CASE WHEN event_time >= TIMESTAMP '2019-11-10 02:00:00' AND event_time < TIMESTAMP '2019-11-10 03:00:00' THEN 'skipped'
            WHEN event_time >= TIMESTAMP '2020-01-12 02:00:00' AND event_time < TIMESTAMP '2020-01-12 03:00:00' THEN 'repeated'
            ELSE 'normal' END AS clock_status,
       CAST(event_time - to_hours(CASE WHEN event_time >= TIMESTAMP '2019-11-10 03:00:00'
                                        AND event_time < TIMESTAMP '2020-01-12 03:00:00' THEN 13 ELSE 12 END) AS DATE) AS event_date
FROM shop_events
