WITH ranked AS (
    SELECT model_name, actual_fraud = 1 AS fraud,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(actual_fraud) OVER (PARTITION BY model_name ORDER BY fraud_probability DESC) AS precision_here
    FROM candidate_scores
    WHERE actual_fraud IN (0, 1) AND fraud_probability IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name ORDER BY fraud_probability)
)
SELECT model_name, count(*) FILTER (fraud) AS frauds, count(*) FILTER (NOT fraud) AS honest_rows,
       (avg(mid_rank) FILTER (fraud) - (frauds + 1) / 2) / nullif(honest_rows, 0) AS auc_roc,
       avg(precision_here) FILTER (fraud) AS average_precision
FROM ranked
GROUP BY model_name
