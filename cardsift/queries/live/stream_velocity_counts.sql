WITH counted AS (
    SELECT feed_id, arrived_at, trans_num, cc_num, trans_date_trans_time AS t FROM transaction_feed
    WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cc_num, trans_num ORDER BY arrived_at, feed_id) = 1
)
SELECT own.feed_id, own.trans_num AS transaction_id, own.cc_num AS customer_id, own.t AS transaction_timestamp,
       count(*) FILTER (known.t >= own.t - INTERVAL 1 DAY) AS txns_last_24h,
       count(*) FILTER (known.t >= own.t - INTERVAL 7 DAY) AS txns_last_7d,
       date_diff('minute', max(known.t), own.t) AS minutes_since_last_txn
FROM counted AS own
LEFT JOIN counted AS known
    ON known.cc_num = own.cc_num AND known.t <= own.t AND (known.arrived_at, known.feed_id) < (own.arrived_at, own.feed_id)
GROUP BY own.feed_id, own.trans_num, own.cc_num, own.t
