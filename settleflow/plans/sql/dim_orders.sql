-- Order dimension with restaurant, time and user surrogates.
WITH orders AS (
  SELECT _id AS order_key, "date" AS order_ts, final_status AS order_status, restaurant.id AS restaurant_key,
         "user".id AS user_key, order_items, update_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs)
  WHERE rn = 1
), rest AS (SELECT DISTINCT _id FROM restaurant_docs), users AS (SELECT DISTINCT _id FROM user_docs)
SELECT SK(o.order_key) AS id, o.order_key, o.order_status, o.restaurant_key, o.order_ts, o.user_key,
       CASE WHEN r._id IS NOT NULL THEN SK(o.restaurant_key) END AS restaurant_id,
       SK(strftime(o.order_ts, '%Y-%m-%d %H:%M:%S.%f')) AS timestamp_id,
       CASE WHEN u._id IS NOT NULL THEN SK(o.user_key) END AS user_id
FROM orders o LEFT JOIN rest r ON r._id = o.restaurant_key LEFT JOIN users u ON u._id = o.user_key
