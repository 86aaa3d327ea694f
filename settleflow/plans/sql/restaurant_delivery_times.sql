-- Median and 90th percentile of the wait from order to delivery, by restaurant and order month.
WITH deliveries AS (
  SELECT order_id, TRY_CAST(order_ts AS TIMESTAMP) AS order_ts, TRY_CAST(delivery_ts AS TIMESTAMP) AS delivery_ts
  FROM delivery_records
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at, order_id NULLS FIRST, order_ts NULLS FIRST,
                             delivery_ts NULLS FIRST) = 1
), orders AS (
  SELECT _id, restaurant.id AS restaurant_key FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), waits AS (
  SELECT restaurant_key, CAST(year(order_ts) AS INTEGER) AS year, CAST(month(order_ts) AS INTEGER) AS month,
         date_diff('microsecond', order_ts, delivery_ts) / 60e6 AS minutes
  FROM deliveries JOIN orders ON order_id = _id WHERE order_ts IS NOT NULL AND delivery_ts IS NOT NULL
)
SELECT restaurant_key, year, month, count(*) AS deliveries, quantile_disc(minutes, 0.5) AS median_minutes,
       quantile_disc(minutes, 0.9) AS p90_minutes
FROM waits GROUP BY ALL
