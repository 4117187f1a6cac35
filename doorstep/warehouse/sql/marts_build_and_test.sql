WITH key_columns AS (
    SELECT unnest(['restaurant_key', 'driver_key', 'zone_key', 'date_key']) AS column_name
),
tests AS (
    SELECT unnest(['unique', 'not_null']) AS test_name, 'order_id' AS column_name
    UNION ALL
    SELECT unnest(['not_null', 'relationships']), column_name FROM key_columns
)
SELECT
    tests.test_name, tests.column_name,
    if(tests.test_name = 'unique', count(DISTINCT order_id), count(failing.test_name)) AS failures,
    failures = 0 AS passed
FROM tests
LEFT JOIN {{fact_test_failures}} AS failing USING (test_name, column_name)
GROUP BY tests.test_name, tests.column_name
