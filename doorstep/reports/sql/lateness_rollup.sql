SELECT
    CASE grouping(city, day_of_week, hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'weekday' WHEN 3 THEN 'city' ELSE 'total'
    END AS grain,
    city, day_of_week, hour,
    count(*) AS order_count,
    count(*) FILTER (is_late) AS late_orders,
    late_orders / order_count AS late_rate,
    avg(prep_time_min) AS avg_prep_time_min,
    avg(delivery_time_min) AS avg_delivery_time_min,
    sum(order_amount) AS total_amount
FROM {{placed_facts}}
GROUP BY ROLLUP (city, day_of_week, hour)
HAVING order_count > 0
