SELECT user_id, first_seen, first_purchase,
       CAST(date_sub('hour', first_seen, first_purchase) AS BIGINT) AS hours_to_first_purchase
FROM (SELECT user_id, MIN(event_time) AS first_seen,
             MIN(CASE WHEN event_type = 'purchase' THEN event_time END) AS first_purchase
      FROM clean GROUP BY user_id)
WHERE first_purchase IS NOT NULL
