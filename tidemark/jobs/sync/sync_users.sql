-- The users after a load of the prior state and one sync.
WITH batch AS (
    SELECT s.*
    FROM shop_users s, (SELECT max(user_id) AS last_id, max(last_updated) AS last_updated FROM prior_users) mark
    WHERE mark.last_id IS NULL
       OR s.user_id > mark.last_id
       OR s.last_updated > coalesce(mark.last_updated, '-infinity')
),
synced AS (
    SELECT * FROM prior_users ANTI JOIN batch USING (user_id)
    UNION ALL
    SELECT * FROM batch
)
SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender,
       partnership, last_login, created, last_updated
FROM synced
