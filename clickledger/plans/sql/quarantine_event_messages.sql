SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN payload IS NULL THEN 'not_object'
            ELSE 'no_event_type' END AS reason,
       msg_value
FROM parsed_messages
WHERE event_type IS NULL
