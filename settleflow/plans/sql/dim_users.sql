-- User dimension: one surrogate per order-system user.
SELECT SK(_id) AS id, _id AS user_id FROM (SELECT DISTINCT _id FROM user_docs)
