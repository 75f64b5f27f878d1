WITH lines AS (
    SELECT *, try_strptime(fields[1], '%Y-%m-%d %H:%M:%S UTC') AS happened_at FROM export_fields
)
SELECT file_id,
       bool_or(line_no = 1 AND fields = ['event_time', 'event_type', 'product_id', 'category_id',
                                         'category_code', 'brand', 'price', 'user_id',
                                         'user_session']) AS header_ok,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < 9) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 9) AS long_lines,
       count(*) FILTER (is_data AND (strftime(happened_at, '%Y-%m-%d %H:%M:%S UTC') = fields[1]
                                     AND year(happened_at) > 0) IS NOT TRUE) AS bad_time_lines,
       count(*) FILTER (is_data AND coalesce(fields[2], '') NOT IN ('view', 'cart', 'purchase'))
           AS unknown_type_lines,
       count(*) FILTER (is_data AND coalesce(fields[6], '') = '') AS no_brand_lines
FROM lines
GROUP BY file_id
