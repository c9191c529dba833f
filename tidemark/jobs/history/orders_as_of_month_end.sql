-- Orders by the status of their newest record that was known at each month's end.
WITH months AS (
    SELECT DISTINCT date_trunc('month', extracted_at)::DATE AS as_of_month FROM order_extracts
),
known AS (
    SELECT *
    FROM months JOIN order_extracts ON extracted_at < as_of_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY as_of_month, order_id ORDER BY updated_at DESC NULLS LAST, extract_id DESC) = 1
)
SELECT as_of_month, order_progress_id, count(*) AS order_count, coalesce(sum(total_price), 0) AS revenue
FROM known
GROUP BY ALL
