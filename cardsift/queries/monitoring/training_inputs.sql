SELECT is_fraud, COLUMNS([
           'transaction_amount', 'customer_avg_amount', 'amount_z_score', 'txns_last_24h', 'txns_last_7d',
           'minutes_since_last_txn', 'hour_of_day', 'is_weekend', 'customer_age', 'is_different_city',
           'is_new_max_amount', 'merchant_fraud_rate', 'is_late_night', 'account_age_days'
       ])::DOUBLE
FROM (${build_fraud_features})
WHERE is_fraud IN (0, 1) AND transaction_timestamp < TIMESTAMP '2020-10-01'
