WITH usable_events AS (FROM {{decoded_messages}} WHERE usable),
first_pick_ups AS (
    SELECT DISTINCT ON (order_id)
        order_id, driver_id, city,
        event_time AS time_picked, event_time + INTERVAL 45 MINUTES AS deadline
    FROM usable_events
    WHERE status = 'picked'
    ORDER BY msg_offset
),
resolutions AS (
    SELECT order_id, min(received_at) AS resolved_at
    FROM usable_events
    WHERE status = 'delivered'
    GROUP BY order_id
)
SELECT *
FROM first_pick_ups
LEFT JOIN resolutions USING (order_id)
WHERE deadline < (SELECT max(received_at) FROM order_messages)
    AND (resolved_at IS NULL OR resolved_at > deadline)
