-- Delivery records converted to declared types; rejected when a value could not be converted.
WITH c AS (
  SELECT delivery_id, fetched_at,
         order_ts AS order_ts_in, delivery_ts AS delivery_ts_in, rate AS rate_in, "sum" AS sum_in, tip_sum AS tip_in,
         CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(order_ts AS TIMESTAMP) END AS order_ts,
         CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(delivery_ts AS TIMESTAMP) END AS delivery_ts,
         TRY_CAST(rate AS INTEGER) AS rate,
         TRY_CAST("sum" AS DECIMAL(14,2)) AS "sum",
         TRY_CAST(tip_sum AS DECIMAL(14,2)) AS tip_sum
  FROM delivery_records
)
SELECT delivery_id, fetched_at, order_ts, delivery_ts, rate, "sum", tip_sum,
       (order_ts_in IS NOT NULL AND order_ts IS NULL) OR (delivery_ts_in IS NOT NULL AND delivery_ts IS NULL)
       OR (rate_in IS NOT NULL AND rate IS NULL) OR (sum_in IS NOT NULL AND "sum" IS NULL)
       OR (tip_in IS NOT NULL AND tip_sum IS NULL) AS rejected
FROM c
