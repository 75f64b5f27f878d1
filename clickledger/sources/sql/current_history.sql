-- The newest version of each cell of the count history.
SELECT row_key, family, qualifier, arg_max(cell_value, version_ms) AS cell_value
FROM history_cells
GROUP BY ALL
