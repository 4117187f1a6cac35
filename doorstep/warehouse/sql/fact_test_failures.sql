SELECT order_id, 'unique' AS test_name, 'order_id' AS column_name, NULL::BIGINT AS bad_key
FROM fact_order QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
UNION ALL
SELECT order_id, 'not_null', 'order_id', NULL FROM fact_order WHERE order_id IS NULL
UNION ALL
SELECT order_id, if(used_key IS NULL, 'not_null', 'relationships'), column_name, used_key
FROM fact_order
UNPIVOT INCLUDE NULLS (used_key FOR column_name IN (restaurant_key, driver_key, zone_key, date_key))
ANTI JOIN (
    SELECT 'restaurant_key' AS column_name, restaurant_key AS used_key FROM dim_restaurant
    UNION ALL SELECT 'driver_key', driver_key FROM dim_driver
    UNION ALL SELECT 'zone_key', zone_key FROM dim_zone
    UNION ALL SELECT 'date_key', date_key FROM dim_date
) USING (column_name, used_key)
