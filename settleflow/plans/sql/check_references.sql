-- Delivery records naming an order or courier that does not exist.
SELECT delivery_id, fetched_at, 'order' AS reference, order_id AS missing_value
FROM delivery_records
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT _id FROM order_docs WHERE _id IS NOT NULL)
UNION ALL
SELECT delivery_id, fetched_at, 'courier', courier_id
FROM delivery_records
WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT _id FROM courier_records WHERE _id IS NOT NULL)
