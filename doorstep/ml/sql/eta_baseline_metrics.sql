WITH examples AS {{eta_training_set}},
train AS (FROM examples WHERE split = 'train'),
errors AS (
    SELECT baseline, delivery_time_min, delivery_time_min - if(
        baseline = 'train_mean',
        (SELECT avg(delivery_time_min) FROM train),
        greatest(distance_km / 18 * 60 + 5, 5)
    ) AS miss
    FROM (SELECT unnest(['train_mean', 'speed_rule']) AS baseline)
    LEFT JOIN examples ON split = 'test'
),
mean_baseline AS (SELECT nullif(avg(abs(miss)), 0) FROM errors WHERE baseline = 'train_mean')
SELECT
    baseline,
    (SELECT count(*) FROM train) AS train_rows,
    count(miss) AS test_rows,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    1 - avg(miss * miss) / nullif(var_pop(delivery_time_min), 0) AS r2,
    100 * (1 - avg(abs(miss)) / (FROM mean_baseline)) AS improvement_pct
FROM errors
GROUP BY baseline
