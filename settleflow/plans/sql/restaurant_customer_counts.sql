-- Orders and distinct customers of each restaurant by day, week and month.
WITH orders AS (
  SELECT _id, restaurant.id AS restaurant_key, "user".id AS user_key, CAST("date" AS DATE) AS day, final_status
  FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
), spans AS (
  SELECT *, unnest(['day', 'week', 'month']) AS span FROM orders WHERE final_status = 'CLOSED'
)
SELECT restaurant_key, span, CAST(date_trunc(span, day) AS DATE) AS span_start, count(*) AS orders_count,
       count(DISTINCT user_key) AS customers_count
FROM spans GROUP BY ALL
