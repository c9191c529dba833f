-- The loaded and the held orders after two runs.
WITH judged AS (
    SELECT *, CASE WHEN strlen(discountcode) > 256 THEN 'too_long' WHEN vendortxcode IS NULL THEN 'required' END AS reason
    FROM (SELECT 1 AS run_no, * FROM prior_orders UNION ALL SELECT 2, * FROM shop_orders)
),
loaded AS (FROM judged WHERE run_no = 1 AND reason IS NULL),
held AS (FROM judged WHERE run_no = 1 AND reason IS NOT NULL),
taken AS (
    SELECT judged.*, order_id IN (SELECT order_id FROM held) AS was_held
    FROM judged, (SELECT max(order_id) AS last_id, max(updated_at) AS last_updated FROM loaded)
    WHERE run_no = 2
      AND (was_held OR last_id IS NULL OR order_id > last_id OR updated_at > coalesce(last_updated, '-infinity'))
),
accepted AS (FROM taken WHERE reason IS NULL),
stores AS (
    SELECT 'target' AS store_name, * FROM loaded ANTI JOIN accepted USING (order_id)
    UNION ALL BY NAME
    SELECT 'target' AS store_name, * FROM accepted
    UNION ALL BY NAME
    SELECT 'held' AS store_name, * REPLACE (if(was_held, 1, 2) AS run_no) FROM taken WHERE reason IS NOT NULL
)
SELECT store_name, order_id, run_no, reason, discountcode, vendortxcode, order_progress_id, total_price, updated_at
FROM stores
