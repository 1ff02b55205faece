SELECT table_name, COUNT(*) AS row_count, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT user_session) AS sessions,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT 'raw' AS table_name, user_id, user_session, event_type, price FROM shop_events
      UNION ALL SELECT 'clean', user_id, user_session, event_type, price FROM clean
      UNION ALL SELECT 'members', user_id, user_session, event_type, price FROM members
      UNION ALL SELECT 'tiered', user_id, user_session, event_type, price FROM seg)
GROUP BY table_name
