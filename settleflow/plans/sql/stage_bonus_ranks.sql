-- Staged ranks: those whose percent and threshold are present and non-negative.
SELECT CAST(id AS BIGINT) AS id, name, CAST(bonus_percent AS DECIMAL(19,5)) AS bonus_percent,
       CAST(min_payment_threshold AS DECIMAL(19,5)) AS min_payment_threshold
FROM loyalty_ranks WHERE bonus_percent >= 0 AND min_payment_threshold >= 0
