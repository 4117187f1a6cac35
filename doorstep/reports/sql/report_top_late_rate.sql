WITH tallies AS (
    SELECT
        dim_zone.city, restaurant_id,
        count(*) FILTER (is_late) AS late_orders, count(*) AS total_orders
    FROM fact_order
    JOIN dim_restaurant USING (restaurant_key)
    JOIN dim_zone USING (zone_key)
    GROUP BY ALL
)
SELECT
    city,
    (row_number() OVER (
        PARTITION BY city ORDER BY late_orders / total_orders DESC, late_orders DESC, restaurant_id
    ))::INTEGER AS rate_rank,
    restaurant_id, late_orders, total_orders,
    ((2000 * late_orders + total_orders) // (2 * total_orders)) / 10 AS late_rate_pct
FROM tallies
WHERE total_orders >= 10 AND late_orders > 0
QUALIFY rate_rank <= 10
