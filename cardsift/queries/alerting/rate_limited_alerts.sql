WITH candidates AS (
    SELECT * FROM scored_transactions
    WHERE fraud_probability >= 0.9
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY fraud_probability DESC, transaction_timestamp, customer_id NULLS LAST
    ) = 1
)
SELECT transaction_id, customer_id, transaction_timestamp::DATE AS alert_date, fraud_probability,
       if(customer_id IS NULL, 1, row_number() OVER (
           PARTITION BY customer_id, alert_date ORDER BY fraud_probability DESC, transaction_timestamp, transaction_id
       ))::INTEGER AS daily_rank,
       if(daily_rank <= 2, 'send', 'suppress') AS decision
FROM candidates
