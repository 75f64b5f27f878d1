-- The event messages that hold an event, typed, with their two-second window of arrival.
SELECT *,
       (arrived_ms // 2000 + 1) * 2000 AS arrival_window_ms,
       try_cast(regexp_extract(payload ->> 'product_id', '^[+-]?\d+$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(payload ->> 'category_id', '^[+-]?\d+$') AS BIGINT) AS category_id,
       payload ->> 'category_code' AS category_code,
       payload ->> 'brand' AS brand,
       try_cast(regexp_extract(payload ->> 'price', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                AS DOUBLE) AS price,
       try_cast(regexp_extract(payload ->> 'user_id', '^[+-]?\d+$') AS BIGINT) AS user_id,
       payload ->> 'user_session' AS user_session,
       CASE WHEN regexp_matches(category_code, '[^\t-\r\x1C-\x1F\p{Z}]|[\x{A0}\x{2007}\x{202F}]')
            THEN split_part(category_code, '.', 1) END AS category
FROM parsed_messages
WHERE event_type IS NOT NULL
