SELECT
    time_bucket(INTERVAL 15 MINUTES, time_delivered) - to_minutes(minutes_back) AS window_start,
    city,
    count(*) AS delivered_orders,
    count(*) FILTER (is_late) AS late_orders,
    late_orders / delivered_orders AS late_rate,
    avg(delivery_time_min) AS avg_delivery_time_min
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{stitched_orders}})
GROUP BY window_start, city
