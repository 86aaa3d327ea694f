-- Staged loyalty accounts, unchanged.
SELECT id, order_user_id FROM loyalty_users
