WITH loaded AS {{loaded_facts}}
SELECT
    order_id,
    if(order_id IN (SELECT order_id FROM fact_order), 'updated', 'inserted') AS action,
    * EXCLUDE (order_id)
FROM loaded
UNION ALL
SELECT
    order_id, 'kept', restaurant_id, driver_id, dim_zone.city, order_date, hour,
    if(isnan(distance_km), NULL, distance_km),
    if(isnan(prep_time_min), NULL, prep_time_min),
    if(isnan(delivery_time_min), NULL, delivery_time_min),
    if(isnan(order_amount), NULL, order_amount), is_late
FROM fact_order
ANTI JOIN loaded USING (order_id)
LEFT JOIN dim_restaurant USING (restaurant_key)
LEFT JOIN dim_driver USING (driver_key)
LEFT JOIN dim_zone USING (zone_key)
LEFT JOIN dim_date USING (date_key)
