SELECT date_trunc('hour', trans_date_trans_time) AS hour_start, category,
       count(*) FILTER (NOT late) AS on_time_messages, count(*) FILTER (late) AS late_messages,
       coalesce(sum(amt) FILTER (NOT late), 0) AS on_time_amount,
       count(*) FILTER (NOT late AND is_fraud = 1) AS on_time_frauds
FROM (SELECT *, arrived_at > trans_date_trans_time + INTERVAL 24 HOUR AS late FROM transaction_feed)
WHERE trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
GROUP BY 1, 2
