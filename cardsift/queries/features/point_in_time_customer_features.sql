WITH past AS (
    SELECT *, count(*) OVER earlier AS prior_count, avg(amt) OVER earlier AS prior_avg_amount,
           if(count(amt) OVER earlier > 1 AND min(amt) OVER earlier = max(amt) OVER earlier,
              0, stddev_samp(amt) OVER earlier) AS prior_stddev_amount,
           max(amt) OVER earlier AS prior_max_amount,
           map_entries(histogram(city) OVER earlier) AS visits
    FROM (${card_timeline})
    WINDOW earlier AS (PARTITION BY cc_num ORDER BY epoch_us(t) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT trans_num AS transaction_id, cc_num AS customer_id, t AS transaction_timestamp, amt AS transaction_amount,
       prior_count, prior_avg_amount, prior_stddev_amount, prior_max_amount,
       if(prior_stddev_amount > 0, (amt - prior_avg_amount) / prior_stddev_amount, 0) AS amount_z_score,
       list_min([{rarity: -(visit.value::BIGINT), name: visit.key} FOR visit IN visits]).name AS prior_home_city,
       (city <> prior_home_city) IS TRUE AS is_different_city
FROM past
