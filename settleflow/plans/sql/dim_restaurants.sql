-- Restaurant dimension from the latest restaurant documents.
SELECT SK(_id) AS id, _id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
       TIMESTAMP '2099-12-31 00:00:00' AS active_to
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM restaurant_docs)
WHERE rn = 1
