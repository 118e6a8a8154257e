WITH frauds AS (
    SELECT customer_id, transaction_timestamp AS t, max(transaction_amount) AS amount,
           bool_or(predicted_fraud = 1) IS TRUE AS hit
    FROM scored_transactions
    WHERE actual_fraud = 1 AND customer_id IS NOT NULL
    GROUP BY customer_id, transaction_id, t
),
paused AS (SELECT *, t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 48 HOUR AS opens FROM frauds),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY t) AS episode FROM paused)
SELECT customer_id, min(t) AS episode_start, max(t) AS episode_end, count(*) AS frauds,
       count(*) FILTER (hit) AS flagged_frauds, coalesce(sum(amount), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (NOT hit), 0) AS missed_amount,
       date_diff('minute', min(t), min(t) FILTER (hit)) AS minutes_to_detection
FROM numbered
GROUP BY customer_id, episode
