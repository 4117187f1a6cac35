SELECT DISTINCT ON (order_id, status, event_time)
    order_id, status, event_time, msg_offset, restaurant_id, driver_id, city
FROM {{decoded_messages}}
WHERE usable
ORDER BY msg_offset
