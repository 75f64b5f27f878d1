SELECT grain,
       floor((window_end_ms - 2000) / length_ms)::BIGINT * length_ms AS period_start_ms,
       event_type,
       sum(event_count)::BIGINT AS event_count,
       count(*) AS window_count,
       max(event_count) AS peak_count
FROM (SELECT *,
             unnest(['minute', 'hour', 'day']) AS grain,
             unnest([60000, 3600000, 86400000]) AS length_ms
      FROM history_counts
      WHERE event_count IS NOT NULL)
GROUP BY 1, 2, 3
