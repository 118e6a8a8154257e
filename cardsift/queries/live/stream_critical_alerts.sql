SELECT transaction_id, min(customer_id) AS customer_id, min(transaction_timestamp) AS transaction_timestamp,
       max(transaction_amount) AS transaction_amount, max(fraud_probability) AS fraud_probability,
       count(*) AS trigger_count
FROM (SELECT * FROM scored_transactions WHERE fraud_probability >= 0.9 AND NOT alert_sent)
GROUP BY transaction_id
