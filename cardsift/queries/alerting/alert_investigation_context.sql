WITH transactions AS (
    SELECT transaction_id, customer_id, transaction_timestamp, max(transaction_amount) AS transaction_amount,
           max(fraud_probability) AS fraud_probability, (max(fraud_probability) >= 0.9) IS TRUE AS is_critical
    FROM scored_transactions
    GROUP BY ALL
)
SELECT *, transaction_id AS alert_transaction_id, 0::DOUBLE AS seconds_from_alert FROM transactions WHERE is_critical
UNION ALL
SELECT t.*, a.transaction_id, epoch(t.transaction_timestamp - a.transaction_timestamp) AS apart
FROM transactions t JOIN transactions a ON t.customer_id = a.customer_id AND a.is_critical AND NOT t.is_critical
WHERE abs(apart) <= 86400
QUALIFY row_number() OVER (
    PARTITION BY t.transaction_id, t.customer_id, t.transaction_timestamp
    ORDER BY abs(apart), a.transaction_timestamp, a.transaction_id
) = 1
