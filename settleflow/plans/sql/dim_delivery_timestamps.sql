-- Time dimension over order instants plus API order and delivery times.
WITH orders AS (
  SELECT _id AS order_key, "date" AS order_ts, final_status AS order_status, restaurant.id AS restaurant_key,
         "user".id AS user_key, order_items, update_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs)
  WHERE rn = 1
), instants AS (
  SELECT order_ts AS ts FROM orders
  UNION ALL SELECT CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(order_ts AS TIMESTAMP) END FROM delivery_records
  UNION ALL SELECT CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(delivery_ts AS TIMESTAMP) END FROM delivery_records
)
SELECT SK(strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS id, ts,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       strftime(ts, '%H:%M:%S.%f') AS time, CAST(ts AS DATE) AS date
FROM (SELECT DISTINCT ts FROM instants WHERE ts IS NOT NULL)
