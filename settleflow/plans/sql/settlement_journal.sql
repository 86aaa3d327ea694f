-- Every change in what a restaurant is owed, as a signed entry at the time it became known.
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
), versions AS (
  SELECT _id AS order_key, update_ts AS known_at, restaurant.id AS restaurant_key, CAST("date" AS DATE) AS day,
         final_status = 'CLOSED' AS closed
  FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id, update_ts) = 1
), times AS (
  SELECT order_key, known_at FROM versions
  UNION SELECT order_key, event_ts FROM lines WHERE order_key IS NOT NULL
), paid AS (
  SELECT t.order_key, t.known_at, count(*) AS n, coalesce(sum(l.quantity * l.price), 0) AS sales,
         coalesce(sum(l.bonus), 0) AS bonus
  FROM times t JOIN lines l ON l.order_key = t.order_key AND l.event_ts <= t.known_at GROUP BY ALL
), states AS (
  SELECT t.order_key, t.known_at, v.restaurant_key, v.day, coalesce(v.closed AND p.n > 0, FALSE) AS counts, p.sales, p.bonus
  FROM times t ASOF LEFT JOIN versions v ON t.order_key = v.order_key AND t.known_at >= v.known_at
  LEFT JOIN paid p ON p.order_key = t.order_key AND p.known_at = t.known_at
), spans AS (
  SELECT *, lead(known_at) OVER (PARTITION BY order_key ORDER BY known_at) AS until FROM states
), changes AS (
  SELECT order_key, restaurant_key, day, known_at, 1 AS n, sales, bonus FROM spans WHERE counts
  UNION ALL
  SELECT order_key, restaurant_key, day, until, -1, -sales, -bonus FROM spans WHERE counts AND until IS NOT NULL
)
SELECT order_key, restaurant_key, day AS settlement_date, known_at AS posted_at, CAST(sum(n) AS INTEGER) AS orders_change,
       CAST(sum(sales) AS DECIMAL(18,4)) AS sales_change, CAST(sum(bonus) AS DECIMAL(18,4)) AS bonus_change,
       CAST(0.75 * sum(sales) - sum(bonus) AS DECIMAL(18,4)) AS reward_change
FROM changes GROUP BY order_key, restaurant_key, day, known_at
HAVING sum(n) <> 0 OR sum(sales) <> 0 OR sum(bonus) <> 0
