WITH incoming AS {{loadable_orders}},
absent(dimension, natural_key, largest_key) AS (
    SELECT 'restaurant', restaurant_id, (SELECT max(restaurant_key) FROM dim_restaurant)
    FROM incoming ANTI JOIN dim_restaurant USING (restaurant_id)
    UNION
    SELECT 'driver', driver_id, (SELECT max(driver_key) FROM dim_driver)
    FROM incoming ANTI JOIN dim_driver USING (driver_id)
    UNION
    SELECT 'zone', city, (SELECT max(zone_key) FROM dim_zone)
    FROM incoming ANTI JOIN dim_zone USING (city)
    UNION
    SELECT 'date', order_date || printf(' %02d', hour), (SELECT max(date_key) FROM dim_date)
    FROM incoming ANTI JOIN dim_date USING (order_date, hour)
)
SELECT
    dimension, natural_key,
    coalesce(largest_key, 0) + row_number() OVER (PARTITION BY dimension ORDER BY natural_key)
        AS surrogate_key
FROM absent
