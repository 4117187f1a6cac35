WITH incoming AS {{next_curated_orders}},
judged AS (
    SELECT *, EXISTS (
        FROM incoming
        WHERE incoming.order_date = earlier.order_date
            AND incoming.city IS NOT DISTINCT FROM earlier.city
    ) AS replaced
    FROM {{lake_batch_job}} AS earlier
)
SELECT
    judged.order_id,
    CASE
        WHEN replaced AND incoming.order_id IS NULL THEN 'lost'
        WHEN NOT replaced AND incoming.order_id IS NOT NULL THEN 'stale_copy'
    END AS issue,
    judged.order_date AS old_order_date, judged.city AS old_city,
    incoming.order_date AS new_order_date, incoming.city AS new_city
FROM judged
LEFT JOIN incoming ON judged.order_id = incoming.order_id
WHERE issue IS NOT NULL
