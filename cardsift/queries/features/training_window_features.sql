WITH dated AS (
    SELECT *, trans_date_trans_time < TIMESTAMP '2020-10-01' AS train,
           CASE WHEN train AND cc_num IS NOT NULL THEN amt END AS known_amount,
           CASE WHEN train AND merchant IS NOT NULL AND is_fraud IN (0, 1) THEN is_fraud END AS known_label
    FROM card_transactions
    WHERE trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
)
SELECT trans_num AS transaction_id, cc_num AS customer_id, trans_date_trans_time AS transaction_timestamp,
       amt AS transaction_amount, if(train, 'train', 'test') AS split_name,
       avg(known_amount) OVER card AS customer_avg_amount,
       if(min(known_amount) OVER card < max(known_amount) OVER card,
          (amt - avg(known_amount) OVER card) / stddev_samp(known_amount) OVER card, 0) AS amount_z_score,
       avg(known_label) OVER other_ids AS merchant_fraud_rate
FROM dated
WINDOW card AS (PARTITION BY cc_num),
       other_ids AS (
           PARTITION BY merchant ORDER BY trans_num
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
       )
