WITH names(actual_fraud, predicted_fraud, outcome) AS (
    VALUES (1, 1, 'Correct - Caught Fraud'), (0, 0, 'Correct - Normal'), (1, 0, 'Missed Fraud'), (0, 1, 'False Alarm')
)
SELECT transaction_id, transaction_amount, merchant_category, actual_fraud, predicted_fraud,
       round((100 * fraud_probability)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS fraud_prob_pct, outcome
FROM scored_transactions LEFT JOIN names USING (actual_fraud, predicted_fraud)
