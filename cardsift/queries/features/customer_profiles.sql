WITH used AS (SELECT * FROM card_transactions WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL),
homes AS (
    SELECT cc_num, city AS home FROM used WHERE city IS NOT NULL GROUP BY cc_num, city
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY count(*) DESC, city) = 1
)
SELECT cc_num AS customer_id, count(*) AS transaction_count, avg(amt) AS customer_avg_amount,
       CASE WHEN count(amt) > 1 AND min(amt) = max(amt) THEN 0 ELSE stddev_samp(amt) END AS customer_stddev_amount,
       any_value(home) AS customer_home_city, min(trans_date_trans_time) AS first_transaction_date
FROM used LEFT JOIN homes USING (cc_num)
GROUP BY cc_num
