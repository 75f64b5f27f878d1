-- The events with a readable time.
SELECT *, epoch_ms(happened_at) AS time_ms, happened_at::DATE AS event_date
FROM (SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS happened_at
      FROM categorised_events)
WHERE strftime(happened_at, '%Y-%m-%d %H:%M:%S UTC') = event_time AND year(happened_at) > 0
