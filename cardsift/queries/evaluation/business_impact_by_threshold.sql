WITH judged AS (
    SELECT threshold, customer_id, transaction_amount AS amount,
           actual_fraud = 1 AND fraud_probability >= threshold AS caught,
           actual_fraud = 1 AND fraud_probability < threshold AS missed,
           actual_fraud = 0 AND fraud_probability >= threshold AS blocked
    FROM (SELECT range / 10 AS threshold FROM range(1, 10)) LEFT JOIN scored_transactions ON transaction_amount > 0
)
SELECT threshold, coalesce(sum(amount) FILTER (caught), 0) AS caught_amount,
       coalesce(sum(amount) FILTER (missed), 0) AS missed_amount,
       coalesce(sum(amount) FILTER (blocked), 0) AS blocked_honest_amount,
       caught_amount / nullif(caught_amount + missed_amount, 0) AS caught_share,
       count(DISTINCT customer_id) FILTER (blocked) AS disturbed_customers,
       count(DISTINCT customer_id) FILTER (missed) AS exposed_customers
FROM judged
GROUP BY threshold
