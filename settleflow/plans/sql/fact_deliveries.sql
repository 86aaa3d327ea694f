-- The delivery fact: one row per delivery that passes the lookups.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY delivery_id
                            ORDER BY fetched_at, order_id NULLS FIRST, order_ts NULLS FIRST, delivery_ts NULLS FIRST,
                                     address NULLS FIRST, rate NULLS FIRST, "sum" NULLS FIRST, tip_sum NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, courier_id DESC NULLS LAST) AS last_rn
  FROM delivery_records
), resolved AS (
  SELECT f.delivery_id,
         f.order_id AS order_key,
         CASE WHEN regexp_full_match(f.order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(f.order_ts AS TIMESTAMP) END AS order_ts,
         CASE WHEN regexp_full_match(f.delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(f.delivery_ts AS TIMESTAMP) END AS delivery_ts,
         f.address,
         CAST(f.rate AS INTEGER) AS rate,
         CAST(f."sum" AS DECIMAL(14,2)) AS s,
         CAST(f.tip_sum AS DECIMAL(14,2)) AS tip,
         l.courier_id AS courier_key
  FROM ranked f JOIN ranked l ON l.delivery_id = f.delivery_id AND l.last_rn = 1
  WHERE f.first_rn = 1
), classified AS (
  SELECT r.*,
         CASE WHEN r.order_key IS NULL OR r.order_key NOT IN (SELECT _id FROM order_docs) THEN 'unknown_order'
              WHEN r.courier_key IS NULL OR r.courier_key NOT IN (SELECT _id FROM courier_records) THEN 'unknown_courier'
              WHEN r.order_ts IS NULL OR r.delivery_ts IS NULL THEN 'bad_time' END AS reason
  FROM resolved r
), fact AS (SELECT * FROM classified WHERE reason IS NULL)
SELECT SK(delivery_id) AS id, delivery_id AS delivery_key, order_key, SK(order_key) AS order_id,
       courier_key, SK(courier_key) AS courier_id, order_ts, delivery_ts, address, rate,
       s AS "sum", tip AS tip_sum
FROM fact
