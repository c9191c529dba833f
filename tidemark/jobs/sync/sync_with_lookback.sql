-- The orders after a sync that reads from 72 hours before the mark, inclusive.
WITH batch AS (
    SELECT s.*
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE mark.last_id IS NULL
       OR s.order_id > mark.last_id
       OR s.updated_at >= coalesce(mark.last_updated - INTERVAL 72 HOUR, '-infinity')
)
SELECT order_id, order_progress_id, total_price, discount, updated_at, false AS taken
FROM prior_orders ANTI JOIN batch USING (order_id)
UNION ALL
SELECT order_id, order_progress_id, total_price, discount, updated_at, true
FROM batch
