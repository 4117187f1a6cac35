SELECT *, false AS is_new FROM dim_driver
UNION ALL
SELECT
    (SELECT coalesce(max(driver_key), 0) FROM dim_driver) + row_number() OVER (ORDER BY driver_id),
    driver_id, driver_age, driver_rating, vehicle_type, true
FROM (SELECT DISTINCT ON (driver_id) * FROM {{loadable_orders}} ORDER BY order_id)
ANTI JOIN dim_driver USING (driver_id)
