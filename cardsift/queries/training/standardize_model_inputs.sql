WITH dated AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, transaction_timestamp < TIMESTAMP '2020-10-01' AS train
    FROM (${build_fraud_features})
    WHERE transaction_timestamp IS NOT NULL
),
cells AS (
    SELECT row_id, train, unnest(range(9)) AS input,
           unnest([transaction_amount, customer_avg_amount, hour_of_day, txns_last_24h, txns_last_7d,
                   minutes_since_last_txn, customer_age, account_age_days, merchant_fraud_rate]) AS x
    FROM dated
),
scales AS (
    SELECT input, avg(x) AS mean, stddev_samp(x) AS deviation FROM cells WHERE train GROUP BY input HAVING min(x) < max(x)
),
scaled AS (
    SELECT row_id, list(coalesce((x - mean) / deviation, 0) ORDER BY input) AS z
    FROM cells LEFT JOIN scales USING (input)
    GROUP BY row_id
),
codes AS (
    SELECT merchant_category, row_number() OVER (ORDER BY count(*) DESC, merchant_category) - 1 AS code
    FROM dated
    WHERE train AND merchant_category IS NOT NULL
    GROUP BY merchant_category
)
SELECT transaction_id, if(train, 'train', 'test') AS split_name, is_fraud,
       z[1] AS scaled_transaction_amount, z[2] AS scaled_customer_avg_amount, z[3] AS scaled_hour_of_day,
       z[4] AS scaled_txns_last_24h, z[5] AS scaled_txns_last_7d, z[6] AS scaled_minutes_since_last_txn,
       z[7] AS scaled_customer_age, z[8] AS scaled_account_age_days, z[9] AS scaled_merchant_fraud_rate,
       minutes_since_last_txn IS NULL AS minutes_missing,
       coalesce(code, (SELECT count(*) FROM codes))::INTEGER AS category_code
FROM dated JOIN scaled USING (row_id) LEFT JOIN codes USING (merchant_category)
