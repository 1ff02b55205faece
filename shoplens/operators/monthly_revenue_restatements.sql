WITH span AS (SELECT date_trunc('month', GREATEST(MAX(event_time), MAX(loaded_at))) + INTERVAL 1 MONTH AS final FROM shop_events),
reports AS (
  SELECT m, unnest(generate_series(m + INTERVAL 1 MONTH, (SELECT final FROM span), INTERVAL 1 MONTH)) AS report
  FROM (SELECT DISTINCT CAST(date_trunc('month', event_time) AS TIMESTAMP) AS m FROM shop_events WHERE event_type = 'purchase')),
broken AS (SELECT user_session, MIN(loaded_at) AS since FROM shop_events WHERE price <= 0 AND user_session IS NOT NULL GROUP BY 1),
sold AS (
  SELECT date_trunc('month', event_time) AS m, loaded_at, price, since
  FROM shop_events LEFT JOIN broken USING (user_session)
  WHERE event_type = 'purchase' AND user_session IS NOT NULL),
figures AS (
  SELECT r.m, r.report, COUNT(s.m) AS purchases, CAST(COALESCE(SUM(s.price), 0) AS DECIMAL(28,2)) AS revenue
  FROM reports r LEFT JOIN sold s ON s.m = r.m AND s.loaded_at < r.report AND (s.since IS NULL OR s.since >= r.report)
  GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS event_month, CAST(report AS DATE) AS report_date, purchases, revenue,
       100 * CAST(revenue AS DOUBLE) / NULLIF(CAST(LAST_VALUE(revenue) OVER (
         PARTITION BY m ORDER BY report ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS share_of_final_pct
FROM figures
