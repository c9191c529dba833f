-- The loaded and the staged orders, without buyer and checkout code wherever an order belonged to a closed account.
WITH stored AS (
    SELECT 'orders' AS store_name, * FROM prior_orders
    UNION ALL BY NAME
    SELECT 'staging' AS store_name, * FROM order_extracts
),
closed AS (SELECT user_id FROM prior_users ANTI JOIN shop_users USING (user_id)),
marked AS (SELECT *, order_id IN (SELECT order_id FROM stored SEMI JOIN closed USING (user_id)) AS erased FROM stored)
SELECT store_name, run_id, extract_id, order_id,
       if(erased, NULL, user_id) AS user_id,
       if(erased, NULL, vendortxcode) AS vendortxcode,
       discountcode, total_price, updated_at, erased
FROM marked
