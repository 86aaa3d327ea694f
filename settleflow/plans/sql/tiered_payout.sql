-- Per courier and order month: the as-written tier payouts summed.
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
), d AS (SELECT * FROM resolved WHERE courier_key IS NOT NULL), month_stats AS (
  SELECT courier_key, year(order_ts) AS y, month(order_ts) AS m,
         coalesce(sum(rate), 0) AS rate_sum, count(rate) AS rated
  FROM d GROUP BY 1, 2, 3
)
SELECT f.courier_key AS courier_id, CAST(ms.y AS INTEGER) AS year, CAST(ms.m AS INTEGER) AS month,
       'as_written' AS rules,
       CAST(sum(CASE WHEN ms.rated = 0 OR f.s IS NULL THEN 0
              WHEN ms.rate_sum < 4 * ms.rated THEN
                   CASE WHEN f.s * 0.05 > 100 THEN f.s * 0.05 WHEN f.s * 0.05 < 100 THEN 100 ELSE 0 END
              WHEN 2 * ms.rate_sum >= 9 * ms.rated AND 10 * ms.rate_sum < 49 * ms.rated THEN
                   CASE WHEN f.s * 0.08 > 175 THEN f.s * 0.08 WHEN f.s * 0.08 < 175 THEN 175 ELSE 0 END
              WHEN 10 * ms.rate_sum > 49 * ms.rated THEN
                   CASE WHEN f.s * 0.10 > 200 THEN f.s * 0.10 WHEN f.s * 0.10 < 200 THEN 200 ELSE 0 END
              ELSE 0 END) AS DECIMAL(14,2)) AS payout
FROM d f JOIN month_stats ms
  ON ms.courier_key = f.courier_key AND ms.y IS NOT DISTINCT FROM year(f.order_ts)
 AND ms.m IS NOT DISTINCT FROM month(f.order_ts)
GROUP BY 1, 2, 3, 4
