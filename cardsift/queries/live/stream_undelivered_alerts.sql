WITH alerts AS (
    SELECT transaction_id, transaction_timestamp, max(fraud_probability) AS fraud_probability
    FROM (SELECT * FROM scored_transactions WHERE fraud_probability >= 0.9 AND NOT alert_sent)
    GROUP BY 1, 2
)
SELECT alerts.*, count(receipt_id) AS failed_attempts
FROM alerts
LEFT JOIN alert_receipts AS receipts
    ON receipts.transaction_id = alerts.transaction_id
    AND sent_at BETWEEN transaction_timestamp AND transaction_timestamp + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
