SELECT (row_number() OVER (
           ORDER BY fraud_probability DESC, transaction_id, transaction_timestamp, transaction_amount, customer_id
       ))::INTEGER AS alert_rank,
       transaction_id, customer_id, transaction_timestamp, transaction_amount, fraud_probability,
       'high_risk' AS risk_category
FROM scored_transactions
WHERE fraud_probability >= 0.9
QUALIFY alert_rank <= 10
