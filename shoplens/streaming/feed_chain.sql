WITH feed_typed AS (
  SELECT *,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS j_top,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.event_time') END AS j_time,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.event_type') END AS j_type,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.product_id') END AS j_product,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.category_id') END AS j_category,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.user_id') END AS j_user,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.price') END AS j_price,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.user_session') END AS j_session,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.category_code') END AS j_code,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.brand') END AS j_brand
  FROM event_feed
),
feed_parsed AS (
  SELECT *,
         CASE WHEN j_time = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(json_extract_string(payload, '$.event_time'), '%Y-%m-%dT%H:%M:%SZ')
              WHEN j_time IN ('BIGINT', 'UBIGINT')
              THEN make_timestamp(CAST(json_extract(payload, '$.event_time') AS BIGINT) * 1000) END AS p_time,
         CASE WHEN j_type = 'VARCHAR' THEN json_extract_string(payload, '$.event_type') END AS p_type,
         CASE WHEN j_price IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(payload, '$.price') AS DECIMAL(18,2))
              WHEN j_price = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.price'), '[+-]?(\d+(\.\d*)?|\.\d+)')
              THEN CAST(json_extract_string(payload, '$.price') AS DECIMAL(18,2)) END AS p_price
  FROM feed_typed
),
feed_checked AS (
  SELECT *,
         COALESCE(j_top = 'OBJECT', FALSE)
         AND p_time IS NOT NULL
         AND p_type IS NOT NULL AND p_type <> ''
         AND COALESCE(j_product IN ('BIGINT', 'UBIGINT'), FALSE)
         AND COALESCE(j_category IN ('BIGINT', 'UBIGINT'), FALSE)
         AND COALESCE(j_user IN ('BIGINT', 'UBIGINT'), FALSE)
         AND (j_price IS NULL OR j_price = 'NULL' OR p_price IS NOT NULL) AS valid
  FROM feed_parsed
),
feed_events AS (
  SELECT CAST(MIN(p_time) AS TIMESTAMP) AS event_time,
         MIN(p_type) AS event_type,
         CAST(MIN(CAST(json_extract(payload, '$.product_id') AS BIGINT)) AS BIGINT) AS product_id,
         CAST(MIN(CAST(json_extract(payload, '$.category_id') AS BIGINT)) AS BIGINT) AS category_id,
         MIN(CASE WHEN j_code = 'VARCHAR' THEN json_extract_string(payload, '$.category_code') END) AS category_code,
         MIN(CASE WHEN j_brand = 'VARCHAR' THEN json_extract_string(payload, '$.brand') END) AS brand,
         MIN(p_price) AS price,
         CAST(MIN(CAST(json_extract(payload, '$.user_id') AS BIGINT)) AS BIGINT) AS user_id,
         MIN(COALESCE(CASE WHEN j_session = 'VARCHAR' THEN json_extract_string(payload, '$.user_session') END, msg_key))
           AS user_session,
         MIN(arrived_at) AS first_arrived_at
  FROM feed_checked WHERE valid GROUP BY payload
)
