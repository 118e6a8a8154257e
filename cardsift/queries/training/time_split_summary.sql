WITH members AS (
    SELECT trans_num, is_fraud, trans_date_trans_time AS t,
           unnest([CASE WHEN t IS NULL THEN 'undated' WHEN t < TIMESTAMP '2020-10-01' THEN 'train' ELSE 'test' END,
                   CASE WHEN t >= TIMESTAMP '2020-06-01' THEN 'baseline_test' END]) AS split_name
    FROM card_transactions
    WHERE trans_num IS NOT NULL
)
SELECT split_name, count(trans_num) AS total_records, count(is_fraud) AS labelled_records,
       coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count,
       round(100000 * sum(is_fraud) / count(is_fraud)) / 1000 AS fraud_rate_pct,
       min(t) AS earliest_date, max(t) AS latest_date
FROM (SELECT unnest(['train', 'test', 'baseline_test', 'undated']) AS split_name)
LEFT JOIN members USING (split_name)
GROUP BY split_name
