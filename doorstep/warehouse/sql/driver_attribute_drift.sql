WITH latest AS (
    SELECT * FROM {{loadable_orders}}
    WHERE driver_age IS NOT NULL AND driver_rating IS NOT NULL AND vehicle_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY time_ordered DESC, order_id DESC) = 1
)
SELECT
    driver_key, driver_id, time_ordered AS last_ordered_at,
    concat_ws(
        ',',
        if(stored.driver_age IS DISTINCT FROM latest.driver_age, 'driver_age', NULL),
        if(stored.driver_rating IS DISTINCT FROM latest.driver_rating, 'driver_rating', NULL),
        if(stored.vehicle_type IS DISTINCT FROM latest.vehicle_type, 'vehicle_type', NULL)
    ) AS changed_columns,
    stored.driver_age, stored.driver_rating, stored.vehicle_type,
    latest.driver_age AS latest_driver_age,
    latest.driver_rating AS latest_driver_rating,
    latest.vehicle_type AS latest_vehicle_type
FROM dim_driver AS stored JOIN latest USING (driver_id)
WHERE changed_columns <> ''
