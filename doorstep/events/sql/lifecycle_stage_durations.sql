WITH winners AS {{latest_events}},
stages(opening, closing) AS (
    VALUES ('placed', 'cooking'), ('cooking', 'picked'), ('picked', 'delivered')
),
passages AS (
    SELECT
        placed.city, opening || '>' || closing AS stage, opened.event_time AS opened_at,
        epoch(closed.event_time - opened.event_time) / 60 AS minutes
    FROM winners AS placed
    JOIN stages ON placed.status = 'placed'
    LEFT JOIN winners AS opened ON opened.order_id = placed.order_id AND opened.status = opening
    LEFT JOIN winners AS closed ON closed.order_id = placed.order_id AND closed.status = closing
)
SELECT
    city, stage, count(opened_at) AS entered, count(minutes) AS finished,
    avg(minutes) AS mean_min, median(minutes) AS median_min, max(minutes) AS max_min
FROM passages
GROUP BY ALL
