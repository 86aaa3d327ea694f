-- Delivery records fetched on 2022-03-15.
SELECT order_id, delivery_id, courier_id, delivery_ts, fetched_at FROM delivery_records
WHERE fetched_at >= TIMESTAMP '2022-03-15 00:00:00' AND fetched_at < TIMESTAMP '2022-03-16 00:00:00'
