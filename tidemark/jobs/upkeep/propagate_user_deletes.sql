-- The loaded users that the source no longer has.
SELECT user_id, created, last_updated,
       (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id) AS order_count
FROM prior_users u ANTI JOIN shop_users USING (user_id)
