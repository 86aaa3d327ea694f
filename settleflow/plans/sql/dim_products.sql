-- Product dimension: distinct restaurant, product id, name and price over current orders.
WITH orders AS (
  SELECT _id AS order_key, "date" AS order_ts, final_status AS order_status, restaurant.id AS restaurant_key,
         "user".id AS user_key, order_items, update_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs)
  WHERE rn = 1
), products AS (
  SELECT DISTINCT restaurant_key, it.id AS product_id, it.name AS product_name,
         CAST(it.price AS DECIMAL(14,2)) AS product_price
  FROM (SELECT restaurant_key, unnest(order_items) AS it FROM orders)
), product_ids AS (
  SELECT p.*, SK(concat_ws('|',
           CASE WHEN restaurant_key IS NULL THEN '~' ELSE length(restaurant_key) || ':' || restaurant_key END,
           CASE WHEN product_id IS NULL THEN '~' ELSE length(product_id) || ':' || product_id END,
           CASE WHEN product_name IS NULL THEN '~' ELSE length(product_name) || ':' || product_name END,
           CASE WHEN product_price IS NULL THEN '~'
                ELSE length(CAST(product_price AS VARCHAR)) || ':' || CAST(product_price AS VARCHAR) END)) AS id
  FROM products p
), rest AS (SELECT DISTINCT _id FROM restaurant_docs)
SELECT p.id, CASE WHEN r._id IS NOT NULL THEN SK(p.restaurant_key) END AS restaurant_id,
       p.restaurant_key, p.product_id, p.product_name, p.product_price,
       TIMESTAMP '2021-12-31 00:00:00' AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
FROM product_ids p LEFT JOIN rest r ON r._id = p.restaurant_key
