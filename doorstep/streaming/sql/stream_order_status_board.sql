SELECT
    order_id, status, event_time AS status_time, restaurant_id, driver_id, city,
    min(event_time) OVER (PARTITION BY order_id) AS first_event_time,
    count(*) OVER (PARTITION BY order_id) AS event_count
FROM {{decoded_messages}}
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY list_position(['placed', 'cooking', 'picked', 'delivered'], status) DESC,
        event_time DESC, msg_offset DESC
) = 1
