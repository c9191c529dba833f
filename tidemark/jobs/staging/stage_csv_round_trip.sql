-- Every user once, unchanged.
SELECT * FROM shop_users
