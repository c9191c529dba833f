-- The extracts from December 2024 on, and the earlier ones of all other orders.
SELECT extract_id, order_id, order_progress_id, total_price, discountcode, updated_at
FROM order_extracts
WHERE extracted_at >= TIMESTAMP '2024-12-01'
   OR order_id NOT IN (SELECT order_id FROM order_extracts WHERE extracted_at >= TIMESTAMP '2024-12-01')
