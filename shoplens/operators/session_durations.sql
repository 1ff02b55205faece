SELECT user_id, user_session, user_segment, session_start, session_end,
       (CASE WHEN CAST(60 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(date_sub('second', session_start, session_end) AS HUGEINT) + CAST(60 AS HUGEINT)) // (2 * CAST(60 AS HUGEINT))) / 100.0 END) AS session_duration_minutes, event_count
FROM (SELECT user_id, user_session, user_segment, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
             CAST(COUNT(*) AS BIGINT) AS event_count
      FROM seg WHERE user_segment = 'Silver' GROUP BY 1, 2, 3)
