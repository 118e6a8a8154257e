SELECT transaction_timestamp::DATE - days_back::INTEGER AS window_start, count(*) AS row_count, ${confusion_cells},
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       avg(fraud_probability) AS avg_probability
FROM (SELECT *, unnest(range(7)) AS days_back FROM scored_transactions)
GROUP BY 1
