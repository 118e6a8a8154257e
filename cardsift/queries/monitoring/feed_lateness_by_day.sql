SELECT arrived_at::DATE AS arrival_day, count(hours) AS dated_messages, count(*) - count(hours) AS undated_messages,
       min(hours) AS min_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours,
       max(hours) AS max_hours
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(trans_date_trans_time)) / 3600e6 AS hours FROM transaction_feed)
GROUP BY 1
