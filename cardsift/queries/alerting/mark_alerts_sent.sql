WITH receipts AS (
    SELECT transaction_id, count(*) AS n, min(sent_at) FILTER (http_status BETWEEN 200 AND 299) AS first_delivered_at
    FROM alert_receipts
    GROUP BY transaction_id
)
SELECT transaction_id, customer_id, transaction_timestamp, fraud_probability,
       alert_sent OR first_delivered_at IS NOT NULL AS alert_sent, coalesce(n, 0) AS attempts, first_delivered_at
FROM scored_transactions LEFT JOIN receipts USING (transaction_id)
