-- The periods in which an order kept its status, total and discount.
WITH starts AS (
    SELECT *, [order_progress_id, total_price, discount] AS state
    FROM (SELECT DISTINCT * FROM order_extracts)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, extract_id)
)
SELECT order_id, (row_number() OVER history)::INTEGER AS version_no, order_progress_id, total_price, discount,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to,
       lead(extract_id) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, extract_id)
