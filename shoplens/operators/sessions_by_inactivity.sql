SELECT user_id, CAST(session_seq AS INTEGER) AS session_seq, MIN(event_time) AS session_start,
       MAX(event_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count
FROM (SELECT *, SUM(new) OVER (PARTITION BY user_id ORDER BY event_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_seq
      FROM (SELECT *, CASE WHEN prev IS NULL OR date_sub('microsecond', prev, event_time) > 1800000000 THEN 1 ELSE 0 END AS new
            FROM (SELECT user_id, event_type, event_time,
                         LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
                  FROM shop_events)))
GROUP BY user_id, session_seq
