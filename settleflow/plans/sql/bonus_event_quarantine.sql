-- Outbox rows that cannot be read, with the reason.
SELECT id, event_type,
       CASE WHEN NOT coalesce(json_valid(event_value), false) THEN 'malformed' ELSE 'missing_field' END AS reason
FROM loyalty_outbox
WHERE NOT coalesce(json_valid(event_value), false)
   OR (event_type = 'bonus_transaction'
       AND (json_extract_string(event_value, '$.order_id') IS NULL
            OR coalesce(json_type(event_value, '$.product_payments'), 'NULL') <> 'ARRAY'))
