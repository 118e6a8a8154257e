WITH attempts AS (
    SELECT *, sent_at::DATE AS day, http_status BETWEEN 200 AND 299 AS delivered,
           row_number() OVER (PARTITION BY transaction_id, delivered ORDER BY sent_at) AS turn
    FROM alert_receipts
)
SELECT day, count(*) AS attempts, count(*) FILTER (delivered) AS deliveries, count(*) FILTER (NOT delivered) AS refusals,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(DISTINCT transaction_id) AS alerts,
       count(*) FILTER (delivered AND turn = 1) AS delivered_alerts,
       count(DISTINCT transaction_id) FILTER (delivered AND turn > 1) AS repeated_alerts
FROM attempts
GROUP BY day
