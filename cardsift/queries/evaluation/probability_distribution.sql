SELECT actual_fraud, count(p) AS scored_rows, min(p) AS min_prob, quantile_cont(p, 0.25) AS q1,
       quantile_cont(p, 0.5) AS median_prob, quantile_cont(p, 0.75) AS q3, max(p) AS max_prob, avg(p) AS avg_prob
FROM (SELECT actual_fraud, fraud_probability AS p FROM scored_transactions)
GROUP BY actual_fraud
