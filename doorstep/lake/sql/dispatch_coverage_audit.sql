WITH exported AS (SELECT order_id, count(*) AS copies FROM {{source_csv_parse}} GROUP BY ALL),
dispatched AS (SELECT order_id, count(*) AS copies FROM dispatch_log GROUP BY ALL)
SELECT
    order_id,
    coalesce(exported.copies, 0) AS exported_rows,
    coalesce(dispatched.copies, 0) AS dispatch_rows,
    CASE
        WHEN dispatch_rows = 0 THEN 'not_dispatched'
        WHEN exported_rows = 0 THEN 'not_exported'
        WHEN dispatch_rows > 1 THEN 'dispatched_again'
    END AS issue
FROM exported FULL JOIN dispatched USING (order_id)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
