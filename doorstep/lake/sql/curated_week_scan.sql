SELECT
    order_id, order_date, city,
    hour(time_ordered)::INTEGER AS hour, dayname(time_ordered) AS day_of_week,
    restaurant_id, driver_id, distance_km, prep_time_min, delivery_time_min,
    if(isnan(order_amount), NULL, order_amount) AS order_amount, is_late
FROM {{lake_batch_job}}
WHERE city = 'Port Velmora' AND order_date BETWEEN '2025-03-09' AND '2025-03-15'
