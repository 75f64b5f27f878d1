SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, category)::INT
           AS place,
       category,
       count(*) AS view_count
FROM (SELECT category, (arrived_ms // 60000 + unnest([1, 2, 3, 4, 5])) * 60000 AS window_end_ms
      FROM accepted_messages
      WHERE event_type = 'view' AND category IS NOT NULL)
GROUP BY window_end_ms, category
QUALIFY place <= 3
