SELECT * FROM bonus_ranks
WHERE id > -1 AND name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0
