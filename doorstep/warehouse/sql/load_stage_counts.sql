WITH judged AS (
    SELECT *, reasons = '' AND order_id IN (SELECT order_id FROM {{loadable_orders}}) AS is_fact
    FROM {{judged_orders}}
)
SELECT
    order_date,
    count(*) AS raw_rows,
    count(*) FILTER (reasons NOT IN ('', 'duplicate')) AS invalid_rows,
    count(*) FILTER (reasons = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reasons = '') AS curated_rows,
    count(*) FILTER (reasons = '' AND NOT is_fact) AS unloadable_rows,
    count(*) FILTER (is_fact) AS fact_rows
FROM judged
GROUP BY order_date
