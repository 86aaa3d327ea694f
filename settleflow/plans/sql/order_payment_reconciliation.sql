-- Orders whose order-system cost or bonus paid disagrees with their loyalty payment lines.
WITH ev AS (
  SELECT id, event_value AS ev FROM loyalty_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)
), idx AS (
  SELECT id, ev,
         unnest(range(CAST(CASE WHEN json_type(ev, '$.product_payments') = 'ARRAY'
                                THEN json_array_length(ev, '$.product_payments') ELSE 0 END AS BIGINT))) AS i
  FROM ev WHERE json_extract_string(ev, '$.order_id') IS NOT NULL
), lines AS (
  SELECT id AS event_id, json_extract_string(ev, '$.order_id') AS order_key,
         TRY_CAST(json_extract_string(ev, '$.product_payments[' || i || '].quantity') AS INTEGER) AS quantity,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].price') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS price,
         CAST(CAST(json_extract_string(ev, '$.product_payments[' || i || '].bonus_payment') AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS bonus_payment
  FROM idx
), totals AS (
  SELECT order_key, sum(quantity * price) AS total, sum(bonus_payment) AS bonus FROM lines GROUP BY 1
), paid AS (
  SELECT e.order_key, e.events, CAST(coalesce(total, 0) AS DECIMAL(14,2)) AS loyalty_total,
         CAST(coalesce(bonus, 0) AS DECIMAL(14,2)) AS loyalty_bonus_payment
  FROM (SELECT json_extract_string(ev, '$.order_id') AS order_key, count(*) AS events FROM ev GROUP BY 1) e
  LEFT JOIN totals t ON t.order_key = e.order_key
), o AS (
  SELECT _id AS order_key, restaurant.id AS restaurant_key, CAST("date" AS DATE) AS order_day, final_status AS order_status,
         CAST(cost AS DECIMAL(14,2)) AS order_cost, CAST(bonus_payment AS DECIMAL(14,2)) AS order_bonus_payment
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM order_docs) WHERE rn = 1
), j AS (
  SELECT o.*, p.events, p.loyalty_total, p.loyalty_bonus_payment,
         CASE WHEN p.events IS NOT NULL AND o.order_status IS DISTINCT FROM 'CLOSED' THEN 'paid_not_closed'
              WHEN o.order_status = 'CLOSED' AND p.events IS NULL THEN 'missing_payment'
              WHEN p.events > 1 THEN 'duplicate_events'
              WHEN p.events IS NOT NULL AND o.order_cost IS DISTINCT FROM p.loyalty_total THEN 'amount_mismatch'
              WHEN p.events IS NOT NULL AND o.order_bonus_payment IS DISTINCT FROM p.loyalty_bonus_payment THEN 'bonus_mismatch'
         END AS reason
  FROM o LEFT JOIN paid p ON p.order_key = o.order_key
)
SELECT order_key, restaurant_key, order_day, order_status, order_cost, loyalty_total, order_bonus_payment,
       loyalty_bonus_payment, CAST(coalesce(events, 0) AS BIGINT) AS events, reason
FROM j WHERE reason IS NOT NULL
