-- Each delivery record with calendar parts of its order time and of its delivery time.
WITH r AS (
  SELECT delivery_id, fetched_at, CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(order_ts AS TIMESTAMP) END AS ots, CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(delivery_ts AS TIMESTAMP) END AS dts
  FROM delivery_records
)
SELECT delivery_id, fetched_at, CAST(ots AS DATE) AS order_date, CAST(month(ots) AS INTEGER) AS order_month,
       CAST(dts AS DATE) AS delivery_date, CAST(month(dts) AS INTEGER) AS delivery_month
FROM r
