WITH payments AS (SELECT *, trans_date_trans_time AS t FROM card_transactions WHERE trans_num IS NOT NULL),
cards AS (${customer_profiles})
SELECT trans_num AS transaction_id, cc_num AS customer_id, t AS transaction_timestamp, amt AS transaction_amount,
       merchant AS merchant_name, category AS merchant_category, city AS transaction_city, state AS transaction_state,
       lat AS transaction_lat, long AS transaction_long, dob AS customer_dob, is_fraud,
       cards.* EXCLUDE (customer_id, transaction_count),
       avg(is_fraud) FILTER (merchant IS NOT NULL) OVER (PARTITION BY merchant) AS merchant_fraud_rate,
       count(*) OVER (by_time RANGE INTERVAL 1 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_24h,
       count(*) OVER (by_time RANGE INTERVAL 7 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_7d,
       last_value(t) OVER before_row AS previous_transaction_timestamp,
       max(amt) OVER before_row AS previous_max_amount,
       if(customer_stddev_amount > 0, (amt - customer_avg_amount) / customer_stddev_amount, 0) AS amount_z_score,
       date_diff('minute', last_value(t) OVER before_row, t) AS minutes_since_last_txn,
       hour(t)::INTEGER AS hour_of_day,
       (isodow(t) >= 6) IS TRUE AS is_weekend,
       (year(t) - year(dob))::INTEGER AS customer_age,
       (city <> customer_home_city) IS TRUE AS is_different_city,
       (amt > coalesce(max(amt) OVER before_row, 0)) IS TRUE AS is_new_max_amount,
       (hour(t) IN (2, 3, 4, 5)) IS TRUE AS is_late_night,
       (t::DATE - first_transaction_date::DATE)::INTEGER AS account_age_days
FROM payments LEFT JOIN cards ON cc_num = cards.customer_id
WINDOW by_time AS (PARTITION BY cc_num ORDER BY t),
       before_row AS (
           PARTITION BY cc_num
           ORDER BY t NULLS LAST, trans_num, amt NULLS LAST, is_fraud, merchant, city, dob,
                    category IS NULL, state IS NULL, lat IS NULL, long IS NULL
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
