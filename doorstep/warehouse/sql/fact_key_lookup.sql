SELECT *, 4 - list_count([restaurant_key, driver_key, zone_key, date_key])::INTEGER AS missing_keys
FROM (
    SELECT
        order_id,
        (SELECT max(restaurant_key) FROM dim_restaurant
            WHERE restaurant_id = incoming.restaurant_id) AS restaurant_key,
        (SELECT max(driver_key) FROM dim_driver WHERE driver_id = incoming.driver_id) AS driver_key,
        (SELECT max(zone_key) FROM dim_zone WHERE city = incoming.city) AS zone_key,
        (SELECT max(date_key) FROM dim_date
            WHERE order_date = incoming.order_date AND hour = incoming.hour) AS date_key
    FROM {{loadable_orders}} AS incoming
)
