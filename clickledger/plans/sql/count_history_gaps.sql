SELECT *, (next_end_ms - last_end_ms) // 2000 - 1 AS missing_windows
FROM (SELECT window_end_ms AS last_end_ms,
             lead(window_end_ms) OVER (ORDER BY window_end_ms) AS next_end_ms
      FROM (SELECT DISTINCT window_end_ms FROM history_counts))
WHERE next_end_ms - last_end_ms >= 4000
