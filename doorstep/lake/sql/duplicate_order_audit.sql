SELECT
    order_id,
    count(*) AS copies,
    count(DISTINCT raw_orders) AS versions,
    count(DISTINCT (order_date, city)) AS lake_partitions,
    min(if(isnan(order_amount), NULL, order_amount)) AS min_amount,
    max(if(isnan(order_amount), NULL, order_amount)) AS max_amount,
    versions > 1 AS conflicting
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING copies > 1
