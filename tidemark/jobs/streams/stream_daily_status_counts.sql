-- The records that came within a week of their change, per day and status.
SELECT updated_at::DATE AS change_date, order_progress_id,
       count(DISTINCT extract_id) AS record_count, count(DISTINCT order_id) AS order_count
FROM order_extracts
WHERE extracted_at <= updated_at + INTERVAL 168 HOUR
GROUP BY ALL
