-- One uncapped sync, where changed orders go with the first run and new ones with their quarter.
WITH batch AS (
    SELECT s.*, coalesce(s.order_id > mark.last_id, true) AS is_new
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE is_new OR s.updated_at > coalesce(mark.last_updated, '-infinity')
),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY is_new ORDER BY order_id) AS place,
           count(*) OVER (PARTITION BY is_new) AS size
    FROM batch
)
SELECT order_id, order_progress_id, total_price, updated_at, 0 AS loaded_in_run
FROM prior_orders ANTI JOIN batch USING (order_id)
UNION ALL
SELECT order_id, order_progress_id, total_price, updated_at,
       CASE WHEN is_new THEN ceil(place / ceil(size / 4)) ELSE 1 END::INTEGER
FROM placed
