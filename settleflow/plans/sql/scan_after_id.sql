-- The first 50,000 outbox rows after id -1, ascending.
SELECT id, event_ts, event_type, event_value FROM loyalty_outbox WHERE id > -1 ORDER BY id LIMIT 50000
