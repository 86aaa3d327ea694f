-- Price paid on every payment line against the menu price in force at order time.
WITH ev AS (
  SELECT id, event_ts, event_value AS ev, json_extract_string(event_value, '$.order_id') AS order_key
  FROM loyalty_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
), idx AS (
  SELECT *, unnest(range(CAST(CASE WHEN json_type(ev, '$.product_payments') = 'ARRAY'
                                   THEN json_array_length(ev, '$.product_payments') ELSE 0 END AS BIGINT))) AS i
  FROM ev
), lines AS (
  SELECT id, event_ts, CAST(i + 1 AS INTEGER) AS line_no, order_key,
         json_extract_string(ev, '$.product_payments[' || i || '].product_id') AS product_key,
         TRY_CAST(json_extract_string(ev, '$.product_payments[' || i || '].quantity') AS INTEGER) AS quantity,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].price') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS price,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].bonus_payment') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS bonus
  FROM idx
), orders AS (
  SELECT _id AS order_key, "date" AS ordered_at, restaurant.id AS restaurant_key
  FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), menus AS (
  SELECT _id, update_ts, menu FROM restaurant_docs
  QUALIFY row_number() OVER (PARTITION BY _id, update_ts) = 1
), sales AS (
  SELECT l.*, o.ordered_at, o.restaurant_key FROM lines l JOIN orders o USING (order_key)
), priced AS (
  SELECT s.*, m.menu FROM sales s
  ASOF LEFT JOIN menus m ON s.restaurant_key = m._id AND s.ordered_at >= m.update_ts
), items AS (
  SELECT id, line_no, CAST(it.price AS DECIMAL(14,2)) AS menu_price
  FROM (SELECT id, line_no, product_key, price, unnest(menu) AS it FROM priced)
  WHERE it._id = product_key AND it.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, line_no ORDER BY abs(menu_price - price), menu_price) = 1
)
SELECT p.id AS event_id, p.line_no, p.order_key, p.restaurant_key, p.product_key, p.ordered_at, p.quantity,
       p.price AS paid_price, i.menu_price,
       CAST(p.quantity * (p.price - i.menu_price) AS DECIMAL(14,2)) AS overcharge
FROM priced p LEFT JOIN items i ON p.id = i.id AND p.line_no = i.line_no
