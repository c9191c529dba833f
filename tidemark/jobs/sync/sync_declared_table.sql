-- The deliveries after a load of the prior orders and one sync.
WITH batch AS (
    SELECT s.*
    FROM shop_orders s, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM prior_orders) mark
    WHERE mark.last_id IS NULL
       OR s.order_id > mark.last_id
       OR s.updated_at > coalesce(mark.last_updated, '-infinity')
),
synced AS (
    SELECT * FROM prior_orders ANTI JOIN batch USING (order_id)
    UNION ALL
    SELECT * FROM batch
)
SELECT order_id AS delivery_id, delivery_method, coalesce(delivery_price, 0) AS delivery_price,
       coalesce(vat_value, 0) AS vat_value, updated_at AS changed
FROM synced
