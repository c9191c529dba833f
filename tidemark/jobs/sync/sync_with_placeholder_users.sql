-- The users, real and stood in for, after a run on the prior users and after one on the present ones.
WITH missing AS (
    SELECT DISTINCT user_id FROM shop_orders ANTI JOIN prior_users USING (user_id) WHERE user_id IS NOT NULL
),
first_run AS (
    SELECT *, false AS is_placeholder FROM prior_users
    UNION ALL BY NAME
    SELECT user_id, true AS is_placeholder FROM missing
),
batch AS (
    SELECT s.*, false AS is_placeholder
    FROM shop_users s, (SELECT max(user_id) AS last_id, max(last_updated) AS last_updated FROM prior_users) mark
    WHERE mark.last_id IS NULL
       OR s.user_id > mark.last_id
       OR s.last_updated > coalesce(mark.last_updated, '-infinity')
       OR s.user_id IN (FROM missing)
),
states AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, * FROM first_run ANTI JOIN batch USING (user_id)
    UNION ALL
    SELECT 2, * FROM batch
)
SELECT run_no, user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
       partnership, last_login, created, last_updated, is_placeholder
FROM states
