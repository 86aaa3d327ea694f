-- Final cursor and staged row count of each loyalty staging load.
SELECT 'bonus_events' AS workflow_key, 'loyalty_outbox' AS source_table, CAST(max(id) AS BIGINT) AS last_loaded_id,
       CAST(count(*) AS BIGINT) AS rows_staged FROM loyalty_outbox
UNION ALL
SELECT 'bonus_ranks', 'loyalty_ranks', CAST(max(id) AS BIGINT), CAST(count(*) AS BIGINT)
FROM loyalty_ranks WHERE bonus_percent >= 0 AND min_payment_threshold >= 0
UNION ALL
SELECT 'bonus_users', 'loyalty_users', CAST(max(id) AS BIGINT), CAST(count(*) AS BIGINT) FROM loyalty_users
