WITH deliveries AS (
    FROM {{warehouse_incremental_load}} WHERE city IS NOT NULL AND order_date IS NOT NULL
)
SELECT * FROM {{summary_of_deliveries}}
