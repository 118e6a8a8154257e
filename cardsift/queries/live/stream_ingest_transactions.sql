SELECT *, (arrived_at > trans_date_trans_time + INTERVAL 24 HOUR) IS TRUE AS is_late
FROM transaction_feed
WHERE trans_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_num, trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city,
                 state, zip, lat, long, city_pop, job, dob, unix_time, merch_lat, merch_long, is_fraud
    ORDER BY arrived_at, feed_id
) = 1
