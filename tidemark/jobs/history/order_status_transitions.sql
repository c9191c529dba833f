-- The moves between statuses and the hours that they take.
WITH stays AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_extracts WHERE updated_at IS NOT NULL AND order_progress_id IS NOT NULL)
    QUALIFY order_progress_id
        IS DISTINCT FROM lag(order_progress_id) OVER (PARTITION BY order_id ORDER BY updated_at, extract_id)
),
moves AS (
    SELECT order_progress_id AS from_status, lead(order_progress_id) OVER history AS to_status,
           (epoch_us(lead(updated_at) OVER history) - epoch_us(updated_at)) / 3600e6 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at, extract_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
