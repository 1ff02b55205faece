SELECT metric, CAST(COUNT(DISTINCT v) AS BIGINT) AS unique_values, MIN(v) AS min_val, MAX(v) AS max_val
FROM (SELECT 'Recency(Days)' AS metric, 1 AS o, CAST(recency AS DOUBLE) AS v FROM metrics
      UNION ALL SELECT 'Frequency(Counts)', 2, CAST(frequency AS DOUBLE) FROM metrics
      UNION ALL SELECT 'Monetary(Amount)', 3, CAST(monetary AS DOUBLE) FROM metrics)
GROUP BY metric, o ORDER BY o
