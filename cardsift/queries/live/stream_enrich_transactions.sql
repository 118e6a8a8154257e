WITH cards AS (${customer_profiles}),
merchants AS (${merchant_fraud_rates}),
maxima AS (SELECT cc_num, max(amt) AS highest FROM card_transactions WHERE trans_num IS NOT NULL GROUP BY cc_num)
SELECT feed_id, trans_num AS transaction_id, cc_num AS customer_id, amt AS transaction_amount,
       cards.customer_id IS NOT NULL AS known_customer, customer_avg_amount,
       if(customer_stddev_amount > 0, (amt - customer_avg_amount) / customer_stddev_amount, 0) AS amount_z_score,
       merchant_fraud_rate, (city <> customer_home_city) IS TRUE AS is_different_city,
       (amt > coalesce(highest, 0)) IS TRUE AS is_new_max_amount
FROM transaction_feed
LEFT JOIN maxima USING (cc_num)
LEFT JOIN cards ON cards.customer_id = cc_num
LEFT JOIN merchants ON merchant_name = merchant
WHERE trans_num IS NOT NULL
