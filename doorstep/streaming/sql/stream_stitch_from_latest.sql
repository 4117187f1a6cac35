WITH after_start AS (FROM order_messages WHERE received_at >= '2025-03-27 12:30:00')
SELECT * FROM (WITH order_messages AS (FROM after_start) SELECT * FROM {{stitched_orders}})
