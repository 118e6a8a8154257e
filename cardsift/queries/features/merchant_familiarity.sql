SELECT trans_num AS transaction_id, cc_num AS customer_id, t AS transaction_timestamp, merchant AS merchant_name,
       count(*) OVER earlier AS prior_visits,
       count(*) OVER earlier = 0 AS is_first_visit,
       (t::DATE - (max(t) OVER earlier)::DATE)::INTEGER AS days_since_last_visit
FROM (SELECT *, trans_date_trans_time AS t FROM card_transactions)
WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL AND t IS NOT NULL AND merchant IS NOT NULL
WINDOW earlier AS (PARTITION BY cc_num, merchant ORDER BY t RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
