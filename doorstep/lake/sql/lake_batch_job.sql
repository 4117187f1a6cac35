SELECT
    * EXCLUDE (reasons)
    REPLACE (try_cast(driver_age AS INTEGER) AS driver_age, nullif(city, '') AS city),
    2 * 6371.0 * asin(sqrt(least(1,
        sin(radians(delivery_lat - restaurant_lat) / 2) ** 2
        + cos(radians(restaurant_lat)) * cos(radians(delivery_lat))
        * sin(radians(delivery_lon - restaurant_lon) / 2) ** 2
    ))) AS distance_km,
    (floor(epoch(time_picked)) - floor(epoch(time_ordered))) / 60 AS prep_time_min,
    (floor(epoch(time_delivered)) - floor(epoch(time_picked))) / 60 AS delivery_time_min,
    delivery_time_min > 45 AS is_late
FROM {{judged_orders}}
WHERE reasons = ''
