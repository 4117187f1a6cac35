SELECT
    order_id,
    CASE WHEN length(restaurant_id) BETWEEN 1 AND 50
        AND restaurant_lat IS NOT NULL AND restaurant_lon IS NOT NULL
        THEN restaurant_id END AS restaurant_id,
    CASE WHEN length(driver_id) BETWEEN 1 AND 50 THEN driver_id END AS driver_id,
    CASE WHEN length(city) BETWEEN 1 AND 50 THEN city END AS city,
    time_ordered::DATE AS order_date,
    hour(time_ordered)::INTEGER AS hour,
    distance_km, prep_time_min, delivery_time_min, NULL::DOUBLE AS order_amount, is_late
FROM {{stitched_orders}}
WHERE length(order_id) BETWEEN 1 AND 50
