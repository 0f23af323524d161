WITH first_mart AS (
    WITH bonus_outbox AS (SELECT * FROM bonus_outbox WHERE event_ts < '2024-03-01')
    SELECT * FROM ${daily_settlement}
), recomputed AS (
    SELECT * FROM daily_settlement
    WHERE settlement_date >= ALL (SELECT settlement_date FROM first_mart)
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM first_mart ANTI JOIN recomputed USING (restaurant_id, settlement_date)
