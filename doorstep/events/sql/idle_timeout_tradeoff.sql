WITH first_arrivals AS (
    SELECT order_id, status, min(epoch_us(received_at)) AS arrival
    FROM {{decoded_messages}}
    WHERE usable
    GROUP BY ALL
),
completions AS (
    SELECT order_id, max(arrival) AS completed_at
    FROM first_arrivals
    WHERE status <> 'cooking'
    GROUP BY ALL
    HAVING count(*) = 3
),
waits AS (
    SELECT order_id, arrival - lag(arrival) OVER (PARTITION BY order_id ORDER BY arrival) AS wait
    FROM first_arrivals JOIN completions USING (order_id)
    WHERE arrival <= completed_at
),
outcomes AS (
    SELECT
        timeout_min,
        (SELECT count(*) FROM completions) AS completed_orders,
        (SELECT count(DISTINCT order_id) FROM waits WHERE wait > timeout_min * 60e6)
            AS orders_at_risk
    FROM unnest([15, 30, 60, 120, 360, 1440]) AS timeouts(timeout_min)
)
SELECT *, orders_at_risk / nullif(completed_orders, 0) AS share_at_risk FROM outcomes
