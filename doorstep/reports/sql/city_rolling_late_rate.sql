WITH days AS (
    SELECT city, order_date, count(*) AS order_count, count(*) FILTER (is_late) AS late_orders
    FROM {{placed_facts}}
    GROUP BY ALL
),
looking_back AS (
    SELECT
        today.*, today.order_date - past.order_date AS age,
        past.order_count AS past_orders, past.late_orders AS past_late
    FROM days AS today
    JOIN days AS past USING (city)
    WHERE age BETWEEN 0 AND 13
)
SELECT
    city, order_date, order_count, late_orders,
    (sum(past_orders) FILTER (age < 7))::BIGINT AS orders_7d,
    sum(past_late) FILTER (age < 7) / orders_7d AS late_rate_7d,
    sum(past_late) FILTER (age >= 7) / sum(past_orders) FILTER (age >= 7) AS previous_late_rate_7d
FROM looking_back
GROUP BY city, order_date, order_count, late_orders
