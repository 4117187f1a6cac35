WITH filled AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), '')) FROM raw_orders_text)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_cells
),
parsed AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {{typed_text_orders}})
    ON COLUMNS(*) INTO NAME column_name VALUE cast_cells
)
SELECT
    column_name,
    (SELECT count(*) FROM raw_orders_text) - filled_cells AS missing_cells,
    cast_cells,
    filled_cells - cast_cells AS failed_cells
FROM filled
JOIN parsed USING (column_name)
WHERE NOT regexp_matches(column_name, '_id$|_type$|^city$')
