SELECT model_name, len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= fraud_probability])::INTEGER AS probability_bin,
       count(*) AS row_count, sum(actual_fraud)::BIGINT AS frauds, avg(fraud_probability) AS avg_probability,
       frauds / row_count AS fraud_rate, avg((fraud_probability - actual_fraud) ** 2) AS brier_score
FROM candidate_scores
WHERE actual_fraud IN (0, 1) AND fraud_probability BETWEEN 0 AND 1
GROUP BY 1, 2
