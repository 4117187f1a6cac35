WITH tallies AS (
    SELECT
        restaurant_id, city, count(nullif(is_late, false)) AS late_orders, count(*) AS total_orders
    FROM fact_order
    JOIN dim_restaurant USING (restaurant_key)
    GROUP BY ALL
)
SELECT *, ((2000 * late_orders + total_orders) // (2 * total_orders)) / 10 AS late_rate_pct
FROM tallies
WHERE late_orders > 0
ORDER BY late_orders DESC, restaurant_id, city NULLS FIRST
LIMIT 10
