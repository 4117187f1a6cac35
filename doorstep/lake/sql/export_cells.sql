-- Every line of the source export, split into cells.
SELECT
    file_name, line_no, line_text,
    line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
    [
        CASE WHEN starts_with(cell, '"')
            THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_extract(cell, '(?s)^"(?:[^"]|"")*"?(.*)$', 1)
            ELSE cell
        END
        FOR cell IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS cells,
    [
        'ID', 'Delivery_person_ID', 'Delivery_person_Age', 'Delivery_person_Ratings',
        'Restaurant_latitude', 'Restaurant_longitude',
        'Delivery_location_latitude', 'Delivery_location_longitude',
        'Type_of_order', 'Type_of_vehicle'
    ] AS required
FROM source_csv_lines
