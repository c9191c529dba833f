-- What each run delivered.
SELECT run_id, count(*) AS staged_rows, count(DISTINCT order_id) AS order_count, max(order_id) AS last_id,
       max(updated_at) AS last_updated, count(*) - count(discountcode) AS null_codes
FROM order_extracts
GROUP BY run_id
