-- Every raw order with the reasons for which cleansing drops it; they are empty if it is kept.
WITH checked AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN order_id IS NULL OR driver_id IS NULL OR order_date IS NULL
            OR time_ordered IS NULL OR time_picked IS NULL OR time_delivered IS NULL
            OR isnan(restaurant_lat) IS NOT FALSE OR isnan(restaurant_lon) IS NOT FALSE
            OR isnan(delivery_lat) IS NOT FALSE OR isnan(delivery_lon) IS NOT FALSE
            THEN 'missing_required' END,
        CASE WHEN abs(restaurant_lat) > 90 AND NOT isnan(restaurant_lat)
            OR abs(restaurant_lon) > 180 AND NOT isnan(restaurant_lon)
            OR abs(delivery_lat) > 90 AND NOT isnan(delivery_lat)
            OR abs(delivery_lon) > 180 AND NOT isnan(delivery_lon)
            THEN 'coordinate_range' END,
        CASE WHEN isnan(driver_rating) OR driver_rating < 0 OR driver_rating > 5
            THEN 'rating_range' END
    ) AS faults
    FROM raw_orders
)
SELECT * EXCLUDE (faults), CASE
    WHEN faults = '' AND row_number() OVER (
        PARTITION BY order_id, faults
        ORDER BY order_amount, driver_id, driver_age, driver_rating,
            restaurant_lat, restaurant_lon, delivery_lat, delivery_lon, order_type, vehicle_type,
            restaurant_id, city, order_date, time_ordered, time_picked, time_delivered
    ) > 1 THEN 'duplicate'
    ELSE faults
END AS reasons
FROM checked
