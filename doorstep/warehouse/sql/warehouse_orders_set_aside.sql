SELECT order_id, order_date, restaurant_id, driver_id, city, vehicle_type, concat_ws(
    ',',
    if(restaurant_id IS NULL, 'not_null(restaurant_id)', NULL),
    if(city IS NULL, 'not_null(city)', NULL),
    if(length(order_id) > 50, 'max_length(order_id)', NULL),
    if(length(restaurant_id) > 50, 'max_length(restaurant_id)', NULL),
    if(length(driver_id) > 50, 'max_length(driver_id)', NULL),
    if(length(city) > 50, 'max_length(city)', NULL),
    if(length(vehicle_type) > 50, 'max_length(vehicle_type)', NULL)
) AS reasons
FROM {{lake_batch_job}}
ANTI JOIN {{loadable_orders}} USING (order_id)
