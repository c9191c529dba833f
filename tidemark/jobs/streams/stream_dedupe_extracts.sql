-- One copy of each record.
SELECT DISTINCT extract_id, run_id, extracted_at, order_id, order_progress_id, total_price, updated_at
FROM order_extracts
