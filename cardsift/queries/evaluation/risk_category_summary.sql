SELECT ${risk_category} AS risk_category, count(*) AS total_transactions, sum(actual_fraud)::BIGINT AS actual_frauds,
       sum(predicted_fraud)::BIGINT AS predicted_frauds, avg(fraud_probability) AS avg_probability,
       round(10000 * actual_frauds / total_transactions) / 100 AS actual_fraud_rate_pct
FROM scored_transactions
GROUP BY 1
