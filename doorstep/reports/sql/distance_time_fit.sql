SELECT
    city, vehicle_type,
    count(*) AS order_count,
    CASE WHEN count(DISTINCT distance_km) > 1
        THEN regr_slope(delivery_time_min, distance_km) END AS minutes_per_km,
    CASE WHEN count(DISTINCT distance_km) > 1
        THEN regr_intercept(delivery_time_min, distance_km) END AS base_minutes,
    CASE WHEN count(DISTINCT distance_km) > 1 AND count(DISTINCT delivery_time_min) > 1
        THEN corr(delivery_time_min, distance_km) END AS correlation
FROM fact_order
JOIN dim_zone USING (zone_key)
JOIN dim_driver USING (driver_key)
WHERE distance_km <= 20 AND NOT isnan(delivery_time_min)
GROUP BY ALL
