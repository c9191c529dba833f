-- The newest record of each order, and how many other rows it had.
SELECT order_id, extract_id, order_progress_id, total_price, discount, vendortxcode, updated_at,
       count(*) OVER (PARTITION BY order_id) - 1 AS removed_rows
FROM order_extracts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, extract_id DESC) = 1
