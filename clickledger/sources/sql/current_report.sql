-- The newest version of each cell of the brand report, and its value as a count or else 0.
SELECT *, coalesce(try_cast(regexp_extract(cell_value, '^\d+$') AS BIGINT), 0) AS event_count
FROM (SELECT row_key, family, qualifier, arg_max(cell_value, version_ms) AS cell_value
      FROM report_cells
      GROUP BY ALL)
