WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY driver_id ORDER BY time_ordered, order_id) AS place,
        place - row_number() OVER (
            PARTITION BY driver_id, driver_age, driver_rating, vehicle_type
            ORDER BY time_ordered, order_id
        ) AS island
    FROM {{lake_batch_job}}
    WHERE driver_age IS NOT NULL AND driver_rating IS NOT NULL AND vehicle_type IS NOT NULL
)
SELECT
    driver_id,
    (row_number() OVER history)::INTEGER AS version_no,
    driver_age, driver_rating, vehicle_type,
    min(time_ordered) AS valid_from,
    lead(min(time_ordered)) OVER history AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS order_count
FROM islands
GROUP BY driver_id, driver_age, driver_rating, vehicle_type, island
WINDOW history AS (PARTITION BY driver_id ORDER BY min(place))
