-- Faulty rows by source table and kind of fault.
WITH faults AS (
  SELECT 'loyalty_ranks' AS source_table, 'bad_value' AS fault,
         coalesce(bonus_percent < 0, TRUE) OR coalesce(min_payment_threshold < 0, TRUE) AS bad FROM loyalty_ranks
  UNION ALL SELECT 'loyalty_users', 'missing_value', order_user_id IS NULL FROM loyalty_users
  UNION ALL SELECT 'loyalty_outbox', 'bad_payload', NOT json_valid(event_value) FROM loyalty_outbox
  UNION ALL SELECT 'order_docs', 'long_product_id',
                   coalesce(len(list_filter(order_items, lambda i: length(i.id) > 100)) > 0, FALSE) FROM order_docs
  UNION ALL SELECT 'courier_records', 'missing_value', name IS NULL FROM courier_records
  UNION ALL SELECT 'delivery_records', 'missing_value',
                   order_id IS NULL OR order_ts IS NULL OR courier_id IS NULL OR address IS NULL OR rate IS NULL
                   OR "sum" IS NULL OR tip_sum IS NULL FROM delivery_records
  UNION ALL SELECT 'delivery_records', 'bad_time',
                   len(list_filter([order_ts, delivery_ts], lambda t: t IS NOT NULL AND NOT (
                     regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL))) > 0 FROM delivery_records
)
SELECT source_table, fault, count(*) AS rows_loaded, CAST(count_if(bad) AS BIGINT) AS faulty_rows
FROM faults GROUP BY ALL
