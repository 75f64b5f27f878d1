WITH fresh AS (
    SELECT brand AS row_key, 'report' AS family, 'purchase_count' AS qualifier,
           count(*)::VARCHAR AS new_value
    FROM shop_events
    WHERE event_type = 'purchase' AND brand <> ''
    GROUP BY brand
)
SELECT row_key, family, qualifier, coalesce(new_value, cell_value) AS cell_value
FROM current_report FULL JOIN fresh USING (row_key, family, qualifier)
