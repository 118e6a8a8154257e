WITH weeks AS (
    SELECT date_trunc('week', transaction_timestamp)::DATE AS week_start, ${confusion_cells}
    FROM scored_transactions
    WHERE actual_fraud IN (0, 1) AND predicted_fraud IN (0, 1)
    GROUP BY 1
),
compared AS (
    SELECT this.*, sum(2 * past.tp) AS past_hits, sum(2 * past.tp + past.fp + past.fn) AS past_tries
    FROM weeks AS this LEFT JOIN weeks AS past ON this.week_start - past.week_start BETWEEN 7 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (past_hits, past_tries), tp / nullif(tp + fp, 0) AS precision_score,
       tp / nullif(tp + fn, 0) AS recall_score, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       past_hits / nullif(past_tries, 0) AS reference_f1,
       (10 * 2 * tp * past_tries < 9 * past_hits * (2 * tp + fp + fn)) IS TRUE AS degraded
FROM compared
