WITH members AS (
    SELECT received_ms // 2000 * 2000 AS window_end_ms,
           unnest(json_keys(payload)) AS event_type,
           unnest(json_extract(payload, '$.*'))::BIGINT AS event_count
    FROM count_payloads
), published AS (
    SELECT window_end_ms, event_type, sum(event_count)::BIGINT AS published_count
    FROM members
    GROUP BY ALL
), stored AS (
    SELECT * RENAME (event_count AS stored_count) FROM history_counts WHERE event_count IS NOT NULL
)
SELECT window_end_ms, event_type, published_count, stored_count,
       CASE WHEN stored_count IS NULL THEN 'not_stored'
            WHEN published_count IS NULL THEN 'not_published'
            ELSE 'different' END AS status
FROM published FULL JOIN stored USING (window_end_ms, event_type)
WHERE published_count IS DISTINCT FROM stored_count
