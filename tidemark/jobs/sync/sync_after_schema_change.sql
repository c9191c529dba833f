-- The orders after a narrow load of the prior state, a backfill of the added columns and one sync.
WITH batch AS (
    SELECT s.*
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE mark.last_id IS NULL OR s.order_id > mark.last_id OR s.updated_at > coalesce(mark.last_updated, '-infinity')
)
SELECT order_id, order_progress_id::BIGINT AS order_progress_id, total_price, updated_at AS updated,
       delivery_method, discount, 'synced' AS origin
FROM batch
UNION ALL
SELECT p.order_id, p.order_progress_id, p.total_price, p.updated_at,
       s.delivery_method, s.discount, if(s.order_id IS NULL, 'source_gone', 'backfilled')
FROM (FROM prior_orders ANTI JOIN batch USING (order_id)) p
LEFT JOIN shop_orders s ON s.order_id = p.order_id
