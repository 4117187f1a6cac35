WITH before_stop AS (FROM order_messages WHERE received_at < '2025-03-29 12:30:00'),
first_run AS (WITH order_messages AS (FROM before_stop) SELECT order_id FROM {{stitched_orders}})
SELECT *, if(order_id IN (FROM first_run), 1, 2) AS completed_in_run
FROM {{stitched_orders}}
