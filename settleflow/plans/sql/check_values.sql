-- Negative or missing rank values, and product ids longer than 100 characters.
SELECT 'rank_bonus_percent' AS rule, CAST(id AS VARCHAR) AS row_key, CAST(bonus_percent AS VARCHAR) AS value
FROM loyalty_ranks WHERE NOT coalesce(bonus_percent >= 0, false)
UNION ALL
SELECT 'rank_min_payment_threshold', CAST(id AS VARCHAR), CAST(min_payment_threshold AS VARCHAR)
FROM loyalty_ranks WHERE NOT coalesce(min_payment_threshold >= 0, false)
UNION ALL
SELECT 'product_id_length', _id, product_id
FROM (SELECT _id, unnest(order_items).id AS product_id FROM order_docs)
WHERE length(product_id) > 100
