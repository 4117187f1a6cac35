WITH worked AS (
    SELECT
        dim_driver.*, fact_order.driver_key AS fact_key, is_late, distance_km, delivery_time_min,
        if(isnan(order_amount), NULL, order_amount) AS amount,
        distance_km <= 20 AND delivery_time_min > 0 AND NOT isnan(delivery_time_min) AS is_real_trip
    FROM dim_driver
    LEFT JOIN fact_order ON dim_driver.driver_key = fact_order.driver_key
)
SELECT
    driver_id, vehicle_type,
    count(fact_key) AS total_orders,
    count(*) FILTER (is_late) AS late_orders,
    late_orders / nullif(total_orders, 0) AS late_rate,
    coalesce(sum(amount), 0) AS total_amount,
    60 * sum(distance_km) FILTER (is_real_trip) / sum(delivery_time_min) FILTER (is_real_trip)
        AS speed_kmh,
    rank() OVER (PARTITION BY vehicle_type ORDER BY count(fact_key) DESC) AS volume_rank
FROM worked
GROUP BY driver_key, driver_id, vehicle_type
