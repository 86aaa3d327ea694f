-- Payments whose order first appeared more than a day after them, or hasn't appeared.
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
), seen AS (
  SELECT _id AS order_key, min(update_ts) AS order_seen_at FROM order_docs GROUP BY _id
), clock AS (
  SELECT greatest((SELECT max(event_ts) FROM loyalty_outbox), (SELECT max(update_ts) FROM order_docs)) AS now
), amounts AS (
  SELECT id, sum(quantity * price) AS amount FROM lines GROUP BY id
)
SELECT ev.id AS event_id, ev.order_key, ev.event_ts, seen.order_seen_at,
       CAST(coalesce(amounts.amount, 0) AS DECIMAL(14,2)) AS amount
FROM ev LEFT JOIN seen USING (order_key) LEFT JOIN amounts ON amounts.id = ev.id, clock
WHERE coalesce(seen.order_seen_at, clock.now) > ev.event_ts + INTERVAL 1 DAY
