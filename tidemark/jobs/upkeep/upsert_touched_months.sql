-- The orders per month before and after a sync, and whether the sync touched the month.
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
SELECT date_trunc('month', added)::DATE AS order_month,
       count(*) FILTER (WHERE NOT after) AS rows_before,
       count(*) FILTER (WHERE after) AS rows_after,
       max(updated_at) FILTER (WHERE after) AS last_updated,
       bool_or(order_id IN (SELECT order_id FROM batch)) AS rewritten
FROM (SELECT *, false AS after FROM prior_orders UNION ALL SELECT *, true FROM synced)
GROUP BY order_month
