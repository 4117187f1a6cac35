WITH streamed AS MATERIALIZED {{stream_warehouse_upsert}},
loaded AS MATERIALIZED {{loaded_facts}},
facts AS (
    SELECT *, if(order_id IN (SELECT order_id FROM streamed), 'settled', 'batch') AS origin
    FROM loaded
    UNION ALL BY NAME
    SELECT *, 'stream' AS origin FROM streamed ANTI JOIN loaded USING (order_id)
),
drivers AS (
    SELECT driver_id, driver_age, driver_rating, vehicle_type FROM dim_driver
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY driver_key DESC) = 1
    UNION ALL
    SELECT DISTINCT driver_id, driver_age, driver_rating, vehicle_type
    FROM {{warehouse_rebuild}} ANTI JOIN dim_driver USING (driver_id)
)
SELECT
    order_id, origin, restaurant_id, driver_id, driver_age,
    if(isnan(driver_rating), NULL, driver_rating) AS driver_rating, vehicle_type,
    city, order_date, hour, distance_km, prep_time_min, delivery_time_min, order_amount, is_late
FROM facts LEFT JOIN drivers USING (driver_id)
