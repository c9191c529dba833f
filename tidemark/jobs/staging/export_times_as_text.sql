-- The users with their times as text.
SELECT user_id, CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE 'unknown' END AS gender, partnership,
       coalesce(strftime(last_login, '%Y-%m-%d %H:%M:%S'), '') AS last_login,
       coalesce(strftime(created, '%Y-%m-%d %H:%M:%S'), '') AS created,
       coalesce(strftime(last_updated, '%Y-%m-%d %H:%M:%S'), '') AS last_updated
FROM shop_users
