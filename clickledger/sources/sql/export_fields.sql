-- Each line of the exports with its fields as a list.
SELECT *,
       line_no <> 1 AND line_text <> '' AS is_data,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM export_lines
