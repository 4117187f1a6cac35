-- The summary mart over any relation that the including statement calls "deliveries".
SELECT
    city, hour,
    count(order_id) AS total_orders,
    avg(delivery_time_min) AS avg_delivery_time,
    avg(distance_km) AS avg_distance_km,
    count(*) FILTER (is_late) AS late_orders
FROM deliveries
GROUP BY ALL
