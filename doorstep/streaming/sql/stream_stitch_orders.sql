SELECT * FROM {{stitched_orders}}
