SELECT row_number() OVER (ORDER BY arrived_at, msg_partition, msg_offset)::INT AS point_no,
       received_ms,
       coalesce((payload ->> 'view')::BIGINT, 0) AS view_count,
       coalesce((payload ->> 'cart')::BIGINT, 0) AS cart_count,
       coalesce((payload ->> 'purchase')::BIGINT, 0) AS purchase_count
FROM (SELECT *
      FROM count_payloads
      WHERE payload IS NOT NULL
      ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC
      LIMIT 15)
