-- The delivery flow end to end returns the courier ledger over all months (tiers as written).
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
), fact AS (SELECT * FROM classified WHERE reason IS NULL), month_stats AS (
  SELECT courier_key, year(order_ts) AS y, month(order_ts) AS m,
         coalesce(sum(rate), 0) AS rate_sum, count(rate) AS rated
  FROM fact GROUP BY 1, 2, 3
), paid AS (
  SELECT f.courier_key, ms.y, ms.m, f.s, f.tip, ms.rate_sum, ms.rated,
         CASE WHEN ms.rated = 0 OR f.s IS NULL THEN 0
              WHEN ms.rate_sum < 4 * ms.rated THEN
                   CASE WHEN f.s * 0.05 > 100 THEN f.s * 0.05 WHEN f.s * 0.05 < 100 THEN 100 ELSE 0 END
              WHEN 2 * ms.rate_sum >= 9 * ms.rated AND 10 * ms.rate_sum < 49 * ms.rated THEN
                   CASE WHEN f.s * 0.08 > 175 THEN f.s * 0.08 WHEN f.s * 0.08 < 175 THEN 175 ELSE 0 END
              WHEN 10 * ms.rate_sum > 49 * ms.rated THEN
                   CASE WHEN f.s * 0.10 > 200 THEN f.s * 0.10 WHEN f.s * 0.10 < 200 THEN 200 ELSE 0 END
              ELSE 0 END AS payout
  FROM fact f JOIN month_stats ms
    ON ms.courier_key = f.courier_key AND ms.y = year(f.order_ts) AND ms.m = month(f.order_ts)
), names AS (
  SELECT _id AS courier_key, name AS courier_name
  FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, name DESC NULLS LAST) AS rn
        FROM courier_records) WHERE rn = 1
), ledger AS (
  SELECT courier_key, y, m, count(*) AS n, sum(s) AS total, sum(tip) AS tips, sum(payout) AS order_sum,
         max(rate_sum) AS rate_sum, max(rated) AS rated
  FROM paid GROUP BY 1, 2, 3
)
SELECT SK(l.courier_key) AS courier_id,
       l.courier_key,
       n.courier_name,
       CAST(l.y AS INTEGER) AS settlement_year,
       CAST(l.m AS INTEGER) AS settlement_month,
       CAST(l.n AS BIGINT) AS orders_count,
       CAST(l.total AS DECIMAL(14,2)) AS orders_total_sum,
       CASE WHEN l.rated > 0
            THEN CAST(CAST((l.rate_sum * 200 + l.rated) // (l.rated * 2) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))
       END AS rate_avg,
       CAST(l.total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(l.order_sum AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(l.tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(l.order_sum + coalesce(l.tips, 0) * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM ledger l LEFT JOIN names n ON n.courier_key = l.courier_key

