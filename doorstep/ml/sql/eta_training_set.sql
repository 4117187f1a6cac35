SELECT
    order_id, distance_km, driver_age, driver_rating, vehicle_type, delivery_time_min, is_late,
    if(('0x' || md5(concat('42:', order_id))[:8])::BIGINT % 5 = 0, 'test', 'train') AS split
FROM fact_order
JOIN dim_driver USING (driver_key)
WHERE driver_age IS NOT NULL AND vehicle_type IS NOT NULL
    AND NOT isnan(driver_rating) AND NOT isnan(delivery_time_min) AND distance_km <= 20
