WITH target AS (SELECT *, CAST(event_time AS DATE) AS day FROM seg WHERE user_segment = 'Silver'),
bought AS (
  SELECT user_id, day, bool_or(hour(event_time) BETWEEN 9 AND 13) AS morning
  FROM target WHERE event_type = 'purchase' GROUP BY 1, 2),
browsed AS (
  SELECT DISTINCT t.user_id, t.day, hour(t.event_time) AS h
  FROM target t LEFT JOIN bought b ON b.user_id = t.user_id AND b.day = t.day
  WHERE t.event_type IN ('view', 'cart') AND b.user_id IS NULL AND isodow(t.day) <= 5
    AND t.day < (SELECT MAX(CAST(event_time AS DATE)) FROM seg))
SELECT CAST(h AS INTEGER) AS hour_of_day, COUNT(*) AS browsing_days, COUNT(b.user_id) AS next_day_buys,
       COUNT(*) FILTER (WHERE b.morning) AS next_morning_buys, 100.0 * COUNT(b.user_id) / COUNT(*) AS next_day_pct,
       100.0 * COUNT(*) FILTER (WHERE b.morning) / COUNT(*) AS next_morning_pct
FROM browsed w LEFT JOIN bought b ON b.user_id = w.user_id AND b.day = w.day + 1
GROUP BY h
