SELECT merchant AS merchant_name, count(*) AS transaction_count, count(DISTINCT cc_num) AS customer_count,
       count(is_fraud) AS labelled_count, avg(is_fraud) AS merchant_fraud_rate,
       count(DISTINCT cc_num) FILTER (is_fraud = 1) AS defrauded_customers
FROM card_transactions
WHERE trans_num IS NOT NULL AND merchant IS NOT NULL
GROUP BY merchant
