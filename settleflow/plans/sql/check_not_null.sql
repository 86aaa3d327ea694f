-- One row per delivery record and required column that is NULL.
SELECT delivery_id, fetched_at, column_name
FROM (
  SELECT delivery_id, fetched_at,
         unnest([CASE WHEN order_id IS NULL THEN 'order_id' END,
                 CASE WHEN order_ts IS NULL THEN 'order_ts' END,
                 CASE WHEN delivery_id IS NULL THEN 'delivery_id' END,
                 CASE WHEN courier_id IS NULL THEN 'courier_id' END,
                 CASE WHEN address IS NULL THEN 'address' END,
                 CASE WHEN delivery_ts IS NULL THEN 'delivery_ts' END,
                 CASE WHEN rate IS NULL THEN 'rate' END,
                 CASE WHEN "sum" IS NULL THEN 'sum' END,
                 CASE WHEN tip_sum IS NULL THEN 'tip_sum' END]) AS column_name
  FROM delivery_records
)
WHERE column_name IS NOT NULL
