SELECT * REPLACE (nullif(city, '') AS city), time_ordered::DATE AS order_date
FROM {{stitched_orders}}
