WITH sides AS (
    SELECT [fields[1], fields[2], fields[3], fields[8], fields[9]] AS parts, true AS is_export
    FROM export_fields
    WHERE is_data
    UNION ALL
    SELECT [event_time, event_type, payload ->> 'product_id', payload ->> 'user_id',
            payload ->> 'user_session'], false
    FROM accepted_messages
), identities AS (
    SELECT [coalesce(part, '') FOR part IN parts] AS identity,
           count(*) FILTER (is_export) AS exports,
           count(*) FILTER (NOT is_export) AS receipts
    FROM sides
    GROUP BY 1
)
SELECT left(identity[1], 13) AS hour_text,
       identity[2] AS event_type,
       sum(exports)::BIGINT AS exported,
       sum(receipts)::BIGINT AS received,
       sum(least(exports, receipts))::BIGINT AS "matched",
       exported - "matched" AS missing,
       received - "matched" AS surplus
FROM identities
GROUP BY 1, 2
