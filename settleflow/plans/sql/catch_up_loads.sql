-- Runs needed by capped loads (ceil(N / cap) plus the final empty run) and keys staged.
SELECT 'loyalty_outbox' AS source_table, CAST(ceil(count(*) / 50000.0) + 1 AS BIGINT) AS runs,
       CAST(count(DISTINCT id) AS BIGINT) AS rows_staged FROM loyalty_outbox
UNION ALL
SELECT 'loyalty_users', CAST(ceil(count(*) / 100.0) + 1 AS BIGINT), CAST(count(DISTINCT id) AS BIGINT) FROM loyalty_users
UNION ALL
SELECT 'order_docs', CAST(ceil((SELECT count(*) FROM (SELECT DISTINCT update_ts, _id FROM order_docs)) / 10000.0) + 1 AS BIGINT),
       CAST(count(DISTINCT _id) AS BIGINT) FROM order_docs
