-- Final (update_ts, _id) cursor and staged document count of each document collection.
WITH c AS (
  SELECT 'orders' AS workflow_key, 'order_docs' AS source_table, _id, update_ts FROM order_docs
  UNION ALL SELECT 'restaurants', 'restaurant_docs', _id, update_ts FROM restaurant_docs
  UNION ALL SELECT 'users', 'user_docs', _id, update_ts FROM user_docs
), hi AS (
  SELECT workflow_key, source_table, max(update_ts) AS last_loaded_ts, CAST(count(DISTINCT _id) AS BIGINT) AS rows_staged
  FROM c GROUP BY 1, 2
)
SELECT h.workflow_key, h.source_table, h.last_loaded_ts,
       (SELECT max(_id) FROM c WHERE c.source_table = h.source_table AND c.update_ts = h.last_loaded_ts) AS last_loaded_key,
       h.rows_staged
FROM hi h
