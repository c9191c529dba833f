-- All changed orders and the first 1000 new ones.
WITH batch AS (
    SELECT s.*
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE mark.last_id IS NULL
       OR s.order_id > mark.last_id
       OR s.updated_at > coalesce(mark.last_updated, '-infinity')
),
reasons AS (
    SELECT *, CASE WHEN coalesce(order_id > (SELECT max(order_id) FROM prior_orders), true)
                   THEN 'new' ELSE 'changed' END AS reason
    FROM batch
)
SELECT order_id, reason, order_progress_id, total_price, updated_at
FROM reasons
QUALIFY reason = 'changed' OR row_number() OVER (PARTITION BY reason ORDER BY order_id) <= 1000
