-- What each run delivered, set against all runs before it.
WITH records AS (
    SELECT *,
           min(run_id) OVER (PARTITION BY order_id) AS first_run,
           max(updated_at) OVER (PARTITION BY order_id ORDER BY run_id GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_before
    FROM order_extracts
)
SELECT run_id, count(*) AS delivered_rows, count(DISTINCT extract_id) AS record_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (WHERE run_id = first_run) AS first_seen_orders,
       count(DISTINCT extract_id) FILTER (WHERE updated_at < latest_before) AS stale_records,
       max(max(order_id)) OVER (ORDER BY run_id) AS last_id,
       max(max(updated_at)) OVER (ORDER BY run_id) AS last_updated
FROM records
GROUP BY run_id
