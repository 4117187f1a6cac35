SELECT
    order_id,
    restaurant_id,
    first_value(restaurant_lat) OVER restaurant AS restaurant_lat,
    first_value(restaurant_lon) OVER restaurant AS restaurant_lon,
    first_value(city) OVER restaurant AS restaurant_city,
    driver_id,
    first_value(driver_age) OVER driver AS driver_age,
    first_value(driver_rating) OVER driver AS driver_rating,
    first_value(vehicle_type) OVER driver AS vehicle_type,
    city, order_date, hour,
    first_value(day_of_week) OVER (PARTITION BY order_date, hour ORDER BY order_id) AS day_of_week,
    distance_km, prep_time_min, delivery_time_min, order_amount, is_late
FROM {{loadable_orders}}
WINDOW
    restaurant AS (PARTITION BY restaurant_id ORDER BY order_id),
    driver AS (PARTITION BY driver_id ORDER BY order_id)
