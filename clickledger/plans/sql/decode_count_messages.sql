SELECT msg_partition, msg_offset, received_ms,
       payload IS NOT NULL AS readable,
       CASE WHEN readable THEN coalesce((payload ->> 'view')::BIGINT, 0) END AS view_count,
       CASE WHEN readable THEN coalesce((payload ->> 'cart')::BIGINT, 0) END AS cart_count,
       CASE WHEN readable THEN coalesce((payload ->> 'purchase')::BIGINT, 0) END AS purchase_count
FROM count_payloads
