-- Per courier key and order month: deliveries, amounts, tips and ratings.
-- A delivery takes its fields from its earliest fetch and its courier from its latest.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY delivery_id
                            ORDER BY fetched_at, order_id NULLS FIRST, order_ts NULLS FIRST, delivery_ts NULLS FIRST,
                                     address NULLS FIRST, rate NULLS FIRST, "sum" NULLS FIRST, tip_sum NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, courier_id DESC NULLS LAST) AS last_rn
  FROM delivery_records
), resolved AS (
  SELECT f.delivery_id,
         CASE WHEN regexp_full_match(f.order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(f.order_ts AS TIMESTAMP) END AS order_ts,
         CAST(f.rate AS INTEGER) AS rate,
         CAST(f."sum" AS DECIMAL(14,2)) AS s,
         CAST(f.tip_sum AS DECIMAL(14,2)) AS tip,
         l.courier_id AS courier_key
  FROM ranked f JOIN ranked l ON l.delivery_id = f.delivery_id AND l.last_rn = 1
  WHERE f.first_rn = 1
)
SELECT courier_key AS courier_id,
       CAST(year(order_ts) AS INTEGER) AS year,
       CAST(month(order_ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(s) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(tip) AS DECIMAL(14,2)) AS tips_sum,
       CAST(count(rate) AS BIGINT) AS rated,
       CAST(coalesce(sum(rate), 0) AS BIGINT) AS rate_sum
FROM resolved
WHERE courier_key IS NOT NULL
GROUP BY 1, 2, 3
