-- Per order and status, the usable event with the latest time.
SELECT *, 0 AS stretch
FROM {{decoded_messages}}
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY order_id, status ORDER BY event_time DESC, msg_offset DESC
) = 1
