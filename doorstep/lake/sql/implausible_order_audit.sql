SELECT
    order_id, order_date, city, distance_km, prep_time_min, delivery_time_min,
    concat_ws(
        ',',
        if(time_picked < time_ordered OR time_delivered < time_picked, 'time_order', NULL),
        if(distance_km > 500, 'distance_range', NULL)
    ) AS reasons
FROM {{lake_batch_job}}
WHERE reasons <> ''
