-- The event log with each event's top category and usable price, null where it has none.
SELECT *,
       CASE WHEN regexp_matches(category_code, '[^\t-\r\x1C-\x1F\p{Z}]|[\x{A0}\x{2007}\x{202F}]')
            THEN split_part(category_code, '.', 1) END AS category,
       CASE WHEN price > 0 AND isfinite(price) THEN price END AS usable_price
FROM shop_events
