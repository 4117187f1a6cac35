SELECT
    msg_offset, is_object, usable, order_id, status, event_time, restaurant_id, driver_id, city,
    restaurant_lat, restaurant_lon, delivery_lat, delivery_lon
FROM {{decoded_messages}}
