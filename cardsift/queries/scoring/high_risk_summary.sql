SELECT risk_level, count(*) AS transaction_count, round(avg(transaction_amount), 2) AS avg_amount,
       round(sum(transaction_amount), 2) AS total_at_risk
FROM (${high_risk_transactions})
GROUP BY risk_level
