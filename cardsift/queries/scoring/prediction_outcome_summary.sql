SELECT outcome, count(*) AS transaction_count, coalesce(sum(transaction_amount), 0) AS total_amount
FROM (${prediction_outcomes})
GROUP BY outcome
