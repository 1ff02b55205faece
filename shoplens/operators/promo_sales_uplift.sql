WITH sold AS (
  SELECT product_id, CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start_date,
         COUNT(*) AS units, CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue
  FROM seg WHERE event_type = 'purchase' GROUP BY 1, 2),
spans AS (
  SELECT product_id, unnest(generate_series(MIN(week_start_date), MAX(week_start_date), INTERVAL 7 DAY)) AS week_start_date
  FROM sold GROUP BY product_id),
ordinary AS (
  SELECT p.product_id, AVG(COALESCE(s.units, 0)) AS normal_units,
         SUM(CAST(COALESCE(s.revenue, 0) AS DOUBLE)) / COUNT(*) AS normal_revenue
  FROM spans p
  LEFT JOIN sold s ON s.product_id = p.product_id AND s.week_start_date = CAST(p.week_start_date AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM leaders l WHERE l.product_id = p.product_id
                      AND l.week_start_date = CAST(p.week_start_date AS DATE))
  GROUP BY p.product_id)
SELECT l.product_id, l.week_start_date, l.discount_depth, s.units, s.revenue, o.normal_units, o.normal_revenue,
       s.units / o.normal_units AS unit_uplift, CAST(s.revenue AS DOUBLE) / o.normal_revenue AS revenue_uplift
FROM leaders l JOIN sold s USING (product_id, week_start_date) JOIN ordinary o USING (product_id)
