SELECT
    order_id, restaurant_id, driver_id, city,
    restaurant_lat, restaurant_lon, delivery_lat, delivery_lon,
    date_trunc('second', time_ordered) AS time_ordered,
    date_trunc('second', time_picked) AS time_picked,
    date_trunc('second', time_delivered) AS time_delivered,
    distance_km, prep_time_min, delivery_time_min, is_late,
    time_ordered::DATE AS order_date
FROM {{lake_batch_job}}
