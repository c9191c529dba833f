-- The collections beyond the mark of the prior state.
WITH batch AS (
    SELECT s.*
    FROM shop_collections s, (SELECT max(id) AS last_id, max(updated_at) AS last_updated FROM prior_collections) mark
    WHERE mark.last_id IS NULL
       OR s.id > mark.last_id
       OR s.updated_at > coalesce(mark.last_updated, '-infinity')
)
SELECT id AS collection_id, name AS collection_name, created_at AS created, updated_at AS updated
FROM batch
