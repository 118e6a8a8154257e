WITH winners AS (
    SELECT * EXCLUDE (response_id, parsed) FROM (${parse_classifier_responses})
    WHERE parsed
    QUALIFY response_id = max(response_id) OVER (PARTITION BY transaction_id)
),
known AS (SELECT transaction_id, bool_or(alert_sent) AS alerted FROM scored_transactions GROUP BY transaction_id),
merged AS (
    SELECT *, 'kept' AS origin FROM scored_transactions ANTI JOIN winners USING (transaction_id)
    UNION ALL
    SELECT winners.*, alerted IS TRUE, if(alerted IS NULL, 'inserted', 'updated')
    FROM winners LEFT JOIN known USING (transaction_id)
)
SELECT * EXCLUDE (merchant_category, alert_sent, origin), ${risk_category} AS risk_category, alert_sent, origin
FROM merged
