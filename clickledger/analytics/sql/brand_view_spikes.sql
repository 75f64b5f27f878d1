WITH hourly AS (
    SELECT brand, epoch_ms(date_trunc('hour', happened_at)) AS hour_start_ms, count(*) AS view_count
    FROM timed_events
    WHERE event_type = 'view' AND brand <> ''
    GROUP BY ALL
), compared AS (
    SELECT *, hour_start_ms - unnest(generate_series(1, 7)) * 86400000 AS earlier_ms
    FROM hourly
    WHERE view_count >= 10 AND hour_start_ms >= (SELECT min(hour_start_ms) FROM hourly) + 604800000
)
SELECT compared.brand, compared.hour_start_ms, compared.view_count,
       median(coalesce(hourly.view_count, 0))::BIGINT AS usual_count
FROM compared
LEFT JOIN hourly ON hourly.brand = compared.brand AND hourly.hour_start_ms = earlier_ms
GROUP BY 1, 2, 3
HAVING compared.view_count > 3 * usual_count
