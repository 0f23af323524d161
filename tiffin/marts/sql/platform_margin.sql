WITH fees AS (
    SELECT year(settlement_date)::INTEGER AS settlement_year,
        month(settlement_date)::INTEGER AS settlement_month, sum(order_processing_fee) AS fee
    FROM daily_settlement
    GROUP BY ALL
), wages AS (
    SELECT settlement_year, settlement_month, sum(courier_order_sum) AS pay,
        sum(courier_order_sum + courier_tips_sum - courier_reward_sum) AS commission
    FROM per_order_ledger
    GROUP BY ALL
)
SELECT settlement_year, settlement_month, coalesce(fee, 0)::DECIMAL(24, 2) AS fee_income,
    coalesce(pay, 0)::DECIMAL(24, 2) AS courier_pay,
    coalesce(commission, 0)::DECIMAL(24, 2) AS tip_commission,
    (fee_income + tip_commission - courier_pay)::DECIMAL(24, 2) AS margin
FROM fees FULL JOIN wages USING (settlement_year, settlement_month)
