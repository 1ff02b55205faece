SELECT brand_key, user_segment, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price), 0) AS DECIMAL(28,2)) AS revenue, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers
FROM (SELECT *, CASE WHEN brand IS NULL OR regexp_replace(brand, '^\s+|\s+$', '', 'g') = '' THEN '(none)'
                     ELSE lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) END AS brand_key
      FROM seg WHERE event_type = 'purchase')
GROUP BY 1, 2
