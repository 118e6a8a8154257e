WITH staged AS (${stage_transactions}),
results(layers, column_name, rule, violations) AS (
    SELECT ['staged', 'features'], 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM staged GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL SELECT ['staged', 'features'], 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM staged
    UNION ALL SELECT ['staged', 'features'], 'customer_id', 'not_null', count(*) - count(customer_id) FROM staged
    UNION ALL SELECT ['staged', 'features'], 'transaction_amount', 'not_null', count(*) - count(transaction_amount) FROM staged
    UNION ALL SELECT ['staged'], 'transaction_timestamp', 'not_null', count(*) - count(transaction_timestamp) FROM staged
    UNION ALL SELECT ['features'], 'is_fraud', 'not_null', count(*) - count(is_fraud) FROM staged
    UNION ALL SELECT ['features'], 'is_fraud', 'accepted_values', count(*) FROM staged WHERE is_fraud NOT IN (0, 1)
    UNION ALL SELECT ['features'], 'transaction_amount', 'no_negative_amounts', count(*) FROM staged WHERE transaction_amount < 0
    UNION ALL SELECT ['predictions'], 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM scored_transactions
    UNION ALL SELECT ['predictions'], 'transaction_id', 'unique', count(*)
    FROM (SELECT 1 FROM scored_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1)
)
SELECT unnest(layers) AS layer, column_name, rule, violations, violations = 0 AS passed FROM results
