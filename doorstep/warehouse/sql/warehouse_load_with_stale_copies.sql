WITH layer AS MATERIALIZED (
    SELECT order_id, max(load_no) AS load_no, count(*) > 1 AS had_stale_copy
    FROM {{curated_partition_overwrite}}
    GROUP BY order_id
),
current_rows AS MATERIALIZED (
    FROM raw_orders WHERE order_id IN (SELECT order_id FROM layer WHERE load_no = 1)
    UNION ALL
    FROM raw_orders_next WHERE order_id IN (SELECT order_id FROM layer WHERE load_no = 2)
)
SELECT facts.*, had_stale_copy
FROM (WITH raw_orders AS (FROM current_rows) FROM {{warehouse_rebuild}}) AS facts
JOIN layer USING (order_id)
