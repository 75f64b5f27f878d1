WITH days AS (
    SELECT category, event_date, count(*) AS view_count
    FROM timed_events
    WHERE event_type = 'view' AND category IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT category, days.event_date, days.view_count,
           sum(other.view_count) FILTER (days.event_date - other.event_date BETWEEN 0 AND 6)
               AS latest,
           sum(other.view_count) FILTER (days.event_date - other.event_date BETWEEN 7 AND 13)
               AS earlier
    FROM days JOIN days AS other USING (category)
    GROUP BY 1, 2, 3
)
SELECT category, event_date, view_count,
       view_count / sum(view_count) OVER (PARTITION BY event_date) AS day_share,
       rank() OVER (PARTITION BY event_date ORDER BY view_count DESC)::INT AS day_rank,
       latest::BIGINT AS views_7d,
       latest / earlier AS growth
FROM weeks
