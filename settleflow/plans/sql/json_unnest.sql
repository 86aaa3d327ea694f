-- One typed row per product payment of every valid payment event.
WITH ev AS (
  SELECT id, event_value AS ev FROM loyalty_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
), idx AS (
  SELECT id, ev,
         unnest(range(CAST(CASE WHEN json_type(ev, '$.product_payments') = 'ARRAY'
                                THEN json_array_length(ev, '$.product_payments') ELSE 0 END AS BIGINT))) AS i
  FROM ev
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
)
SELECT event_id AS id, line_no, product_key AS product_id, product_name, quantity, price, product_cost,
       bonus_payment, bonus_grant
FROM lines
