-- The typed event on each data line of the exports, bound by position.
SELECT file_id,
       nullif(fields[1], '') AS event_time,
       nullif(fields[2], '') AS event_type,
       try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS category_id,
       nullif(fields[5], '') AS category_code,
       nullif(fields[6], '') AS brand,
       try_cast(regexp_extract(fields[7], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
           AS price,
       try_cast(regexp_extract(fields[8], '^[+-]?\d+$') AS BIGINT) AS user_id,
       nullif(fields[9], '') AS user_session,
       fields
FROM export_fields
WHERE is_data
