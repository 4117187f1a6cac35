WITH cooked AS (
    FROM {{lake_batch_job}} WHERE restaurant_id IS NOT NULL AND time_picked > time_ordered
),
-- The load can only peak at an instant when an order is placed.
loads AS (
    SELECT
        restaurant_id, placed.order_id, placed.time_ordered AS instant, count(*) AS in_preparation
    FROM cooked AS placed
    JOIN cooked AS other USING (restaurant_id)
    WHERE other.time_ordered <= placed.time_ordered AND placed.time_ordered < other.time_picked
    GROUP BY ALL
)
SELECT
    restaurant_id,
    count(*) AS order_count,
    max(in_preparation) AS peak_orders,
    first(instant ORDER BY in_preparation DESC, instant) AS peak_at
FROM loads
GROUP BY restaurant_id
