WITH training AS (
    SELECT count(*) AS training_rows, coalesce(sum(is_fraud), 0)::BIGINT AS training_frauds,
           round(avg(is_fraud), 6) AS training_fraud_rate
    FROM card_transactions
    WHERE trans_num IS NOT NULL AND is_fraud IS NOT NULL AND trans_date_trans_time < TIMESTAMP '2020-10-01'
),
matrix AS (SELECT ${confusion_cells} FROM scored_transactions)
SELECT *, ${reported_rates},
       coalesce(round(10000 * tn / nullif(tn + fp, 0)) / 10000, 0) AS specificity,
       if(precision_score > 0.8, 'High', if(precision_score > 0.5, 'Moderate', 'Low')) AS precision_reading,
       if(recall_score > 0.8, 'High', if(recall_score > 0.5, 'Moderate', 'Low')) AS recall_reading,
       (SELECT count(*) + 1 FROM model_registry) AS registry_rows
FROM training POSITIONAL JOIN matrix
