WITH curated AS {{lake_batch_job}}
SELECT * FROM (
    SELECT 'curated', 'restaurant_id', 'not_null', count(*) FROM curated WHERE restaurant_id IS NULL
    UNION ALL SELECT 'curated', 'city', 'not_null', count(*) FROM curated WHERE city IS NULL
    UNION ALL SELECT 'curated', 'order_id', 'max_length', count(*)
        FROM curated WHERE length(order_id) > 50
    UNION ALL SELECT 'curated', 'restaurant_id', 'max_length', count(*)
        FROM curated WHERE length(restaurant_id) > 50
    UNION ALL SELECT 'curated', 'driver_id', 'max_length', count(*)
        FROM curated WHERE length(driver_id) > 50
    UNION ALL SELECT 'curated', 'city', 'max_length', count(*)
        FROM curated WHERE length(city) > 50
    UNION ALL SELECT 'curated', 'vehicle_type', 'max_length', count(*)
        FROM curated WHERE length(vehicle_type) > 50
    UNION ALL SELECT 'fact_order', 'order_id', 'max_length', count(*)
        FROM fact_order WHERE length(order_id) > 50
    UNION ALL SELECT 'dim_restaurant', 'restaurant_id', 'max_length', count(*)
        FROM dim_restaurant WHERE length(restaurant_id) > 50
    UNION ALL SELECT 'dim_driver', 'driver_id', 'max_length', count(*)
        FROM dim_driver WHERE length(driver_id) > 50
    UNION ALL SELECT 'dim_zone', 'city', 'max_length', count(*)
        FROM dim_zone WHERE length(city) > 50
    UNION ALL SELECT 'dim_date', 'day_of_week', 'max_length', count(*)
        FROM dim_date WHERE length(day_of_week) > 10
    UNION ALL SELECT 'fact_order', 'order_id', 'unique', count(order_id)
        FROM (SELECT order_id FROM fact_order GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_restaurant', 'restaurant_id', 'unique', count(restaurant_id)
        FROM (SELECT restaurant_id FROM dim_restaurant GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_driver', 'driver_id', 'unique', count(driver_id)
        FROM (SELECT driver_id FROM dim_driver GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_zone', 'city', 'unique', count(city)
        FROM (SELECT city FROM dim_zone GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'order_date,hour', 'unique', count(hour)
        FROM (SELECT order_date, hour FROM dim_date GROUP BY ALL HAVING count(*) > 1)
) AS checks(table_name, column_name, check_name, failures)
