WITH inputs AS (${training_inputs}),
ranked AS (
    SELECT feature, is_fraud, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM (UNPIVOT inputs ON COLUMNS(* EXCLUDE is_fraud) INTO NAME feature VALUE value)
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value * 1048576))
)
SELECT feature, sum(is_fraud)::BIGINT AS frauds, sum(1 - is_fraud)::BIGINT AS honest_rows,
       (sum(is_fraud * mid_rank) - frauds * (frauds + 1) / 2) / nullif(frauds * honest_rows, 0) AS auc_roc
FROM ranked
GROUP BY feature
