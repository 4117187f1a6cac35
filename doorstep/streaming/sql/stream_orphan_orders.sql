SELECT
    order_id,
    concat_ws(
        ',',
        if(bool_or(status = 'placed'), NULL, 'placed'),
        if(bool_or(status = 'picked'), NULL, 'picked'),
        if(bool_or(status = 'delivered'), NULL, 'delivered')
    ) AS missing_statuses,
    count(*) AS event_count,
    max(received_at) AS last_received_at
FROM {{decoded_messages}}
WHERE usable
GROUP BY order_id
HAVING missing_statuses <> ''
    AND last_received_at + INTERVAL 2 HOURS < (SELECT max(received_at) FROM order_messages)
