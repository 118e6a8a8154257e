SELECT trans_num AS transaction_id, merchant AS merchant_name, trans_date_trans_time AS transaction_timestamp,
       count(merchant) FILTER (is_fraud IN (0, 1)) OVER earlier AS prior_labelled,
       count(merchant) FILTER (is_fraud = 1) OVER earlier AS prior_frauds,
       prior_frauds / nullif(prior_labelled, 0) AS merchant_fraud_rate
FROM card_transactions
WHERE trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
WINDOW earlier AS (
    PARTITION BY merchant ORDER BY epoch_us(trans_date_trans_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
