WITH deliveries AS (
    SELECT msg_partition, msg_offset, time_ms,
           arrived_ms - time_ms AS delay_ms,
           max(time_ms) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS latest_ms,
           count(time_ms) OVER (PARTITION BY msg_partition ORDER BY arrived_ms - time_ms)
               AS no_slower,
           count(time_ms) OVER (PARTITION BY msg_partition) AS timed
    FROM parsed_messages
)
SELECT msg_partition,
       count(*) AS message_count,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
       count(time_ms) AS timed_count,
       min(delay_ms) FILTER (no_slower * 2 >= timed) AS median_delay_ms,
       min(delay_ms) FILTER (no_slower * 100 >= timed * 99) AS p99_delay_ms,
       max(delay_ms) AS max_delay_ms,
       count(*) FILTER (time_ms < latest_ms) AS out_of_order_count
FROM deliveries
GROUP BY msg_partition
