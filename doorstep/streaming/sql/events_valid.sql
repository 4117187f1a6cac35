SELECT
    msg_offset, received_at, order_id, status, event_time, restaurant_id, driver_id, city,
    restaurant_lat, restaurant_lon, delivery_lat, delivery_lon
FROM {{decoded_messages}}
WHERE usable AND well_formed
