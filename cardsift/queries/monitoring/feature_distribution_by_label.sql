WITH numbers AS (
    SELECT is_fraud,
           COLUMNS(['transaction_amount', 'customer_avg_amount', 'amount_z_score', 'txns_last_24h', 'txns_last_7d',
                    'minutes_since_last_txn', 'hour_of_day', 'is_weekend', 'customer_age', 'is_different_city',
                    'is_new_max_amount', 'merchant_fraud_rate', 'is_late_night', 'account_age_days'])::DOUBLE
    FROM (${build_fraud_features})
    WHERE is_fraud IN (0, 1)
)
SELECT feature, is_fraud, count(x) AS value_count, count(*) - count(x) AS null_count, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.5) AS median_value, max(x) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))
GROUP BY feature, is_fraud
