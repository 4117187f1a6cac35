-- The lake job's rules applied to the next raw drop alone.
WITH raw_orders AS (FROM raw_orders_next)
SELECT * FROM {{lake_batch_job}}
