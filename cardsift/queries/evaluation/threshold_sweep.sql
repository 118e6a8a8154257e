WITH sweep AS (
    SELECT threshold,
           count(*) FILTER (actual_fraud = 1 AND fraud_probability >= threshold) AS tp,
           count(*) FILTER (actual_fraud = 0 AND fraud_probability >= threshold) AS fp,
           count(*) FILTER (actual_fraud = 1 AND fraud_probability < threshold) AS fn,
           tp + fp AS predictions_flagged,
           round(10000 * tp / nullif(tp + fp, 0)) / 10000 AS precision_score,
           round(10000 * tp / nullif(tp + fn, 0)) / 10000 AS recall_score,
           round(20000 * nullif(tp, 0) / (2 * tp + fp + fn)) / 10000 AS f1_score
    FROM (SELECT range / 10 AS threshold FROM range(1, 10)) LEFT JOIN scored_transactions ON actual_fraud IN (0, 1)
    GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY coalesce(f1_score, 0) DESC, threshold) = 1 AS is_best FROM sweep
