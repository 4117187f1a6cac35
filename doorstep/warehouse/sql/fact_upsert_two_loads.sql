WITH earlier AS {{loaded_facts}},
later AS (WITH raw_orders AS (FROM raw_orders_next) SELECT * FROM {{loaded_facts}})
SELECT
    order_id,
    CASE
        WHEN order_id IN (SELECT order_id FROM (FROM earlier INTERSECT FROM later)) THEN 'unchanged'
        WHEN order_id IN (SELECT order_id FROM earlier) THEN 'updated'
        ELSE 'inserted'
    END AS action,
    * EXCLUDE (order_id)
FROM later
UNION ALL
SELECT order_id, 'kept', * EXCLUDE (order_id) FROM earlier ANTI JOIN later USING (order_id)
