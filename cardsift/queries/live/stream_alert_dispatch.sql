WITH firsts AS (
    SELECT response_id, transaction_id, customer_id, transaction_timestamp, transaction_amount, fraud_probability,
           transaction_id IN (SELECT transaction_id FROM scored_transactions WHERE alert_sent) AS alerted
    FROM (${parse_classifier_responses})
    WHERE fraud_probability >= 0.9
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY response_id) = 1
)
SELECT * EXCLUDE (alerted),
       CASE WHEN alerted THEN 'already_alerted'
            WHEN customer_id IS NULL OR row_number() OVER queue <= 2 THEN 'send'
            ELSE 'suppress' END AS decision
FROM firsts
WINDOW queue AS (PARTITION BY customer_id, transaction_timestamp::DATE, alerted ORDER BY response_id)
