SELECT
    order_id,
    string_agg(status, '>' ORDER BY msg_offset) AS statuses,
    count(*) AS message_count,
    min(msg_offset) AS first_offset,
    CASE
        WHEN statuses = 'placed>cooking>picked>delivered' THEN 'complete'
        WHEN statuses IN ('placed', 'placed>cooking', 'placed>cooking>picked') THEN 'in_progress'
        ELSE 'wrong'
    END AS verdict
FROM {{decoded_messages}}
WHERE well_formed
GROUP BY order_id
