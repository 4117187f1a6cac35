-- The facts that a load writes, with natural keys in place of surrogate keys.
SELECT
    order_id, restaurant_id, driver_id, city, order_date, hour,
    distance_km, prep_time_min, delivery_time_min, order_amount, is_late
FROM {{loadable_orders}}
