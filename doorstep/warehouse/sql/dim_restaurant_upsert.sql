SELECT *, false AS is_new FROM dim_restaurant
UNION ALL
SELECT
    (SELECT coalesce(max(restaurant_key), 0) FROM dim_restaurant)
        + row_number() OVER (ORDER BY restaurant_id),
    restaurant_id, restaurant_lat, restaurant_lon, city, true
FROM (SELECT DISTINCT ON (restaurant_id) * FROM {{loadable_orders}} ORDER BY order_id)
ANTI JOIN dim_restaurant USING (restaurant_id)
