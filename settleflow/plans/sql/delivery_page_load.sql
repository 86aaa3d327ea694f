-- Deliveries of the latest complete run of each zone and week.
WITH pages AS (
  SELECT run_id, zone, window_from, window_to, page_offset, body, json_array_length(body) AS n
  FROM delivery_api_pages
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END
  QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY request_id DESC) = 1
), ends AS (
  SELECT run_id, min(page_offset) AS stop FROM pages WHERE n = 0 AND page_offset % 50 = 0 GROUP BY run_id
), complete AS (
  SELECT p.run_id, any_value(p.zone) AS zone, any_value(window_from) AS window_from, any_value(window_to) AS window_to,
         any_value(stop) AS stop
  FROM pages p JOIN ends USING (run_id) WHERE page_offset <= stop AND page_offset % 50 = 0
  GROUP BY p.run_id HAVING count(*) = any_value(stop) / 50 + 1
), loaded AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY zone, window_from, window_to ORDER BY run_id DESC) = 1
), records AS (
  SELECT p.run_id, p.page_offset, unnest(json_extract(body, '$[*]')) AS r
  FROM pages p JOIN loaded USING (run_id) WHERE p.page_offset < stop
)
SELECT r->>'$.delivery_id' AS delivery_id, r->>'$.order_id' AS order_id, TRY_CAST(r->>'$.order_ts' AS TIMESTAMP) AS order_ts,
       r->>'$.courier_id' AS courier_id, r->>'$.address' AS address, TRY_CAST(r->>'$.delivery_ts' AS TIMESTAMP) AS delivery_ts,
       TRY_CAST(r->>'$.rate' AS INTEGER) AS rate, CAST(CAST(r->>'$.sum' AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS "sum",
       CAST(CAST(r->>'$.tip_sum' AS DECIMAL(38,10)) AS DECIMAL(14,2)) AS tip_sum, run_id
FROM records WHERE r->>'$.delivery_id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r->>'$.delivery_id' ORDER BY run_id DESC, page_offset DESC) = 1
