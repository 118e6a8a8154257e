WITH counts AS (
    SELECT DISTINCT fraud_probability AS threshold,
           count(*) FILTER (actual_fraud = 1) OVER flagged AS tp, count(*) FILTER (actual_fraud = 0) OVER flagged AS fp,
           count(*) FILTER (actual_fraud = 1) OVER () - tp AS fn, count(*) FILTER (actual_fraud = 0) OVER () - fp AS tn
    FROM scored_transactions
    WHERE actual_fraud IN (0, 1) AND fraud_probability IS NOT NULL
    WINDOW flagged AS (ORDER BY fraud_probability DESC)
)
SELECT *, tp / (tp + fp) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / (2 * tp + fp + fn) AS f1_score, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM counts
