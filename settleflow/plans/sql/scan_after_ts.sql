-- The first 10,000 order document rows after (2022-01-01 00:00:00, '') in (update_ts, _id) order.
SELECT _id, update_ts, final_status FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' OR (update_ts = TIMESTAMP '2022-01-01 00:00:00' AND _id > '')
ORDER BY update_ts, _id LIMIT 10000
