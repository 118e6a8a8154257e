SELECT trans_num AS transaction_id, cc_num AS customer_id, trans_date_trans_time AS transaction_timestamp,
       amt AS transaction_amount,
       avg(amt) FILTER (cc_num IS NOT NULL) OVER card AS customer_avg_amount,
       if(cc_num IS NOT NULL AND min(amt) OVER card < max(amt) OVER card,
          (amt - avg(amt) OVER card) / stddev_samp(amt) OVER card, 0) AS amount_z_score,
       avg(is_fraud) FILTER (merchant IS NOT NULL) OVER (PARTITION BY merchant) AS merchant_fraud_rate,
       count(*) OVER (by_time RANGE INTERVAL 1 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_24h,
       count(*) OVER (by_time RANGE INTERVAL 7 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_7d
FROM (${upsert_transaction_feed})
WHERE trans_num IS NOT NULL
WINDOW card AS (PARTITION BY cc_num), by_time AS (PARTITION BY cc_num ORDER BY trans_date_trans_time)
