WITH spenders AS (
    SELECT id AS account_id, order_user_id AS user_id,
        coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS spend
    FROM staged_accounts
    LEFT JOIN sales_with_orders AS sale ON sale.user_id = order_user_id AND order_status = 'CLOSED'
    GROUP BY id, order_user_id
)
SELECT spenders.*, id AS rank_id, name AS rank_name, bonus_percent
FROM spenders LEFT JOIN staged_ranks ON min_payment_threshold <= spend
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY min_payment_threshold DESC, id DESC) = 1
