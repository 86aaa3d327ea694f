-- Staged loyalty events: every outbox row, unchanged.
SELECT id, event_ts, event_type, event_value FROM loyalty_outbox
