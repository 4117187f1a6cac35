WITH lines AS {{export_cells}},
picked AS (
    SELECT
        file_name, line.line_no,
        [nullif(line.cells[list_position(header.cells, name)], '') FOR name IN header.required]
            AS texts
    FROM lines AS line
    JOIN lines AS header USING (file_name)
    WHERE header.is_header AND list_has_all(header.cells, header.required)
        AND NOT line.is_header AND line.line_text <> ''
),
typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN texts
    ] AS numbers
    FROM picked
)
SELECT
    file_name, line_no, texts[1] AS order_id, texts[2] AS driver_id,
    CASE WHEN numbers[3] = trunc(numbers[3]) THEN try_cast(numbers[3] AS INTEGER) END AS driver_age,
    numbers[4] AS driver_rating,
    numbers[5] AS restaurant_lat, numbers[6] AS restaurant_lon,
    numbers[7] AS delivery_lat, numbers[8] AS delivery_lon,
    texts[9] AS order_type, texts[10] AS vehicle_type
FROM typed
