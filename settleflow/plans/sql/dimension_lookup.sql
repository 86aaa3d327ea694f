-- Every order row with its restaurant surrogate, or found = false.
WITH rest AS (SELECT DISTINCT _id FROM restaurant_docs)
SELECT o._id, o.update_ts, o.restaurant.id AS restaurant_key, r._id IS NOT NULL AS found,
       CASE WHEN r._id IS NOT NULL THEN SK(r._id) END AS restaurant_id
FROM order_docs o LEFT JOIN rest r ON r._id = o.restaurant.id
