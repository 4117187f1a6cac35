WITH incoming AS {{next_curated_orders}}
SELECT * FROM incoming
UNION ALL
SELECT * FROM {{lake_batch_job}} AS stored
WHERE order_id NOT IN (SELECT order_id FROM incoming)
