-- A summary of the whole synced table.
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
SELECT added::DATE AS order_date, order_progress_id, count(*) AS order_count,
       sum((coalesce(total_price, 0)::VARCHAR::DECIMAL(20, 2) * 100)::BIGINT)::BIGINT AS total_cents
FROM synced
GROUP BY ALL
