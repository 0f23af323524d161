WITH legacy AS (SELECT * FROM legacy_ledger ASOF JOIN pay_tiers ON rate_avg >= from_rating),
    per_order AS (SELECT * FROM per_order_ledger ASOF JOIN pay_tiers ON rate_avg >= from_rating)
SELECT courier_id, settlement_year, settlement_month, legacy.courier_reward_sum AS legacy_reward,
    per_order.courier_reward_sum::DECIMAL(24, 2) AS per_order_reward,
    (legacy_reward - per_order_reward)::DECIMAL(24, 2) AS overpayment,
    legacy.share != per_order.share AS tier_differs
FROM legacy JOIN per_order USING (courier_id, settlement_year, settlement_month)
