-- Sales fact joined to product rows on the product id alone (a shared id repeats the line).
WITH orders AS (
  SELECT _id AS order_key, "date" AS order_ts, final_status AS order_status, restaurant.id AS restaurant_key,
         "user".id AS user_key, order_items, update_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs)
  WHERE rn = 1
), ev AS (
  SELECT id, event_value AS ev FROM loyalty_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
), idx AS (
  SELECT id, ev,
         unnest(range(CAST(CASE WHEN json_type(ev, '$.product_payments') = 'ARRAY'
                                THEN json_array_length(ev, '$.product_payments') ELSE 0 END AS BIGINT))) AS i
  FROM ev WHERE json_extract_string(ev, '$.order_id') IS NOT NULL
), lines AS (
  SELECT id AS event_id, CAST(i + 1 AS INTEGER) AS line_no,
         json_extract_string(ev, '$.order_id') AS order_key,
         json_extract_string(ev, '$.product_payments[' || i || '].product_id') AS product_key,
         json_extract_string(ev, '$.product_payments[' || i || '].product_name') AS product_name,
         TRY_CAST(json_extract_string(ev, '$.product_payments[' || i || '].quantity') AS INTEGER) AS quantity,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].price') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS price,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].product_cost') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS product_cost,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].bonus_payment') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS bonus_payment,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].bonus_grant') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS bonus_grant
  FROM idx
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
), sales AS (
  SELECT l.*, o.order_status, o.restaurant_key, o.order_ts
  FROM lines l JOIN orders o ON o.order_key = l.order_key
)
SELECT s.event_id, s.line_no, s.order_key, s.product_key, SK(s.order_key) AS order_id, p.id AS product_id,
       s.quantity AS "count", s.price, CAST(s.quantity * s.price AS DECIMAL(14,2)) AS total_sum,
       s.bonus_payment, s.bonus_grant
FROM sales s LEFT JOIN product_ids p ON p.product_id = s.product_key
