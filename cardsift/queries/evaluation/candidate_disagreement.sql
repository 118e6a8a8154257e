WITH verdicts AS (
    SELECT model_name, transaction_id, max(predicted_fraud) AS class, max(predicted_fraud) = max(actual_fraud) AS correct
    FROM candidate_scores
    WHERE actual_fraud IN (0, 1) AND predicted_fraud IN (0, 1)
    GROUP BY 1, 2
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_transactions,
       count(*) FILTER (a.class <> b.class) AS disagreements,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar_statistic
FROM verdicts AS a JOIN verdicts AS b ON a.transaction_id = b.transaction_id AND a.model_name < b.model_name
GROUP BY 1, 2
