-- Key values that occur in more than one row of the courier and delivery records.
SELECT 'courier_records' AS table_name, _id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM courier_records WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1
UNION ALL
SELECT 'delivery_records', delivery_id, CAST(count(*) AS BIGINT)
FROM delivery_records WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING count(*) > 1
