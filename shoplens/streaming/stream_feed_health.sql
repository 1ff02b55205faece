WITH r AS (
  SELECT *, CAST(arrived_at AS DATE) AS arrival_date,
         ROW_NUMBER() OVER (PARTITION BY payload ORDER BY arrived_at, feed_partition, feed_offset) AS copy_no
  FROM feed_checked)
SELECT arrival_date, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS redelivered,
       CAST(COUNT(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid,
       CAST(COUNT(*) FILTER (WHERE valid AND date_sub('microsecond', p_time, arrived_at) > 3600000000) AS BIGINT) AS late
FROM r GROUP BY 1 ORDER BY 1
