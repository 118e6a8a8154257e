WITH last_messages AS (
    SELECT * FROM transaction_feed
    WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, feed_id DESC) = 1
)
SELECT cc_num AS customer_id, count(*) AS transaction_count, avg(amt) AS avg_amount, stddev_samp(amt) AS stddev_amount,
       max(amt) AS max_amount, max(trans_date_trans_time) AS last_transaction_time
FROM last_messages
WHERE cc_num IS NOT NULL
GROUP BY cc_num
