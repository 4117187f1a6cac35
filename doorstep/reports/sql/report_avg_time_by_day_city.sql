SELECT
    order_date, city,
    sign(avg(delivery_time_min)) * floor((abs(avg(delivery_time_min)) + 1e-9) * 10 + 0.5) / 10
        AS avg_delivery_time_min,
    count(*) AS order_count
FROM {{placed_facts}}
GROUP BY ALL
ORDER BY order_date, city
