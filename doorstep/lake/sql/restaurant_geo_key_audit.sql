SELECT
    translate(printf('REST_%.2f_%.2f', restaurant_lat, restaurant_lon), '.-', 'pm') AS geo_id,
    count(*) AS order_rows,
    count(DISTINCT (restaurant_lat, restaurant_lon)) AS distinct_points,
    count(*) FILTER (
        restaurant_id IS DISTINCT FROM
        translate(printf('REST_%.2f_%.2f', restaurant_lat, restaurant_lon), '.-', 'pm')
    ) AS mismatched_rows
FROM raw_orders
WHERE abs(restaurant_lat) <= 90 AND abs(restaurant_lon) <= 180
GROUP BY geo_id
