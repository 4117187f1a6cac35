WITH incoming AS {{next_curated_orders}},
layer AS (
    SELECT *, 2 AS load_no FROM incoming
    UNION ALL
    SELECT *, 1 FROM {{lake_batch_job}} AS earlier
    WHERE NOT EXISTS (
        FROM incoming
        WHERE incoming.order_date = earlier.order_date
            AND incoming.city IS NOT DISTINCT FROM earlier.city
    )
)
SELECT
    order_id, load_no, order_date, city, restaurant_id, driver_id,
    distance_km, prep_time_min, delivery_time_min, order_amount, is_late
FROM layer
