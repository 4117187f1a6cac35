WITH lines AS {{export_cells}},
headers AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(cells, name)] AS missing
    FROM lines
    WHERE is_header
)
SELECT
    file_name,
    len(missing) = 0 AS accepted,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len([cell FOR cell IN cells IF NOT list_contains(required, cell)])::INTEGER AS extra_columns,
    (
        SELECT count(*) FROM lines
        WHERE lines.file_name = headers.file_name AND NOT is_header AND line_text <> ''
    ) AS data_lines
FROM headers
