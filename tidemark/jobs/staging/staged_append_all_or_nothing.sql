-- Which staged runs can be loaded whole.
WITH split AS (
    SELECT run_id, file_name, line_no, csv_text,
           coalesce(regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){10}'), false) AS well_formed,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '\N')
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM staged_orders
    WHERE starts_with(file_name, 'part-')
),
typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN TRY_CAST(x AS BIGINT) END FOR x IN f] AS integers,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(x AS DOUBLE))
                 THEN TRY_CAST(x AS DOUBLE) END FOR x IN f] AS numbers,
           [CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                      AND x NOT LIKE '0000%' THEN TRY_CAST(x AS TIMESTAMP) END FOR x IN f] AS times
    FROM split
),
records AS (
    SELECT run_id, file_name, line_no, csv_text,
           integers[1] AS order_id, integers[2] AS user_id, f[3] AS checkout_id, numbers[4] AS total_price,
           f[5] AS discountcode, numbers[6] AS delivery_price, TRY_CAST(integers[7] AS INTEGER) AS order_progress_id,
           f[8] AS payment_method, times[9] AS created, times[10] AS updated,
           CASE WHEN NOT well_formed THEN 'shape'
                WHEN f[1] <> '' AND order_id IS NULL THEN 'order_id'
                WHEN f[2] <> '' AND user_id IS NULL THEN 'user_id'
                WHEN f[4] <> '' AND total_price IS NULL THEN 'total_price'
                WHEN f[6] <> '' AND delivery_price IS NULL THEN 'delivery_price'
                WHEN f[7] <> '' AND order_progress_id IS NULL THEN 'order_progress_id'
                WHEN f[9] <> '' AND created IS NULL THEN 'created'
                WHEN f[10] <> '' AND updated IS NULL THEN 'updated'
           END AS reason
    FROM typed
),
runs AS (
    SELECT run_id, bool_or(file_name = '_SUCCESS') AS finished FROM staged_orders GROUP BY run_id
)
SELECT run_id,
       CASE WHEN NOT finished THEN 'unfinished' WHEN count(reason) > 0 THEN 'refused' ELSE 'loaded' END AS status,
       count(line_no) AS record_count,
       count(reason) AS invalid_count,
       CASE WHEN finished AND count(reason) = 0 THEN count(line_no) ELSE 0 END AS loaded_rows
FROM runs LEFT JOIN records USING (run_id)
GROUP BY run_id, finished
