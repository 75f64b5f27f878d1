SELECT row_key, family, qualifier,
       max(version_ms) AS version_ms,
       arg_max(cell_value, version_ms) AS cell_value,
       CASE WHEN regexp_full_match(row_key, '\d{13} ms')
            THEN epoch_ms(try_cast(row_key[1:13] AS BIGINT))::DATE END AS history_date,
       count(*) - 1 AS rows_dropped
FROM history_cells
GROUP BY row_key, family, qualifier
