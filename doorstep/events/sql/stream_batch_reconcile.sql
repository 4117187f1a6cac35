WITH compared AS (
    SELECT
        streamed.order_id AS stream_id, batched.order_id AS batch_id,
        concat_ws(
            ',',
            if(streamed.restaurant_id IS DISTINCT FROM batched.restaurant_id,
                'restaurant_id', NULL),
            if(streamed.driver_id IS DISTINCT FROM batched.driver_id, 'driver_id', NULL),
            if(nullif(streamed.city, '') IS DISTINCT FROM batched.city, 'city', NULL),
            if(streamed.time_ordered <> date_trunc('second', batched.time_ordered),
                'time_ordered', NULL),
            if(streamed.time_picked <> date_trunc('second', batched.time_picked),
                'time_picked', NULL),
            if(streamed.time_delivered <> date_trunc('second', batched.time_delivered),
                'time_delivered', NULL)
        ) AS differences,
        streamed.delivery_time_min AS stream_delivery_min,
        batched.delivery_time_min AS batch_delivery_min
    FROM {{stitched_orders}} AS streamed
    FULL JOIN {{lake_batch_job}} AS batched ON streamed.order_id = batched.order_id
    WHERE streamed.order_id IS NOT NULL OR batched.time_ordered
        BETWEEN (SELECT min(received_at) FROM order_messages)
        AND (SELECT max(received_at) FROM order_messages)
)
SELECT
    coalesce(stream_id, batch_id) AS order_id,
    CASE
        WHEN batch_id IS NULL THEN 'stream_only'
        WHEN stream_id IS NULL THEN 'batch_only'
        WHEN differences = '' THEN 'equal'
        ELSE 'different'
    END AS outcome,
    if(outcome = 'different', differences, NULL) AS differing_columns,
    stream_delivery_min, batch_delivery_min
FROM compared
