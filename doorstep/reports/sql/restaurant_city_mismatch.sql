WITH per_city AS (
    SELECT restaurant_id, dim_restaurant.city AS stored_city, dim_zone.city, count(*) AS orders
    FROM fact_order
    JOIN dim_restaurant USING (restaurant_key)
    JOIN dim_zone USING (zone_key)
    GROUP BY ALL
)
SELECT
    restaurant_id, stored_city,
    first(city ORDER BY orders DESC, city) AS main_city,
    sum(orders)::BIGINT AS total_orders,
    (sum(orders) FILTER (city IS DISTINCT FROM stored_city))::BIGINT AS mismatched_orders,
    max(orders) AS main_city_orders,
    main_city IS NOT DISTINCT FROM stored_city AS stored_is_main
FROM per_city
GROUP BY restaurant_id, stored_city
HAVING mismatched_orders > 0
