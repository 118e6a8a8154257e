SELECT grouping(month_start, state, category)::INTEGER AS rollup_level, month_start, state, category,
       count(*) AS transaction_count, count(DISTINCT cc_num) AS customer_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count, coalesce(sum(amt), 0) AS total_amount,
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
FROM (SELECT *, date_trunc('month', trans_date_trans_time)::DATE AS month_start FROM card_transactions)
WHERE trans_num IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (month_start, state, category)
HAVING count(*) > 0
