SELECT is_fraud, count(*) AS row_count, 100 * row_count / sum(row_count) OVER () AS percentage,
       CASE WHEN is_fraud IN (0, 1) THEN sum(row_count) FILTER (is_fraud IN (0, 1)) OVER () / (2 * row_count) END
           AS class_weight
FROM card_transactions
WHERE trans_num IS NOT NULL AND is_fraud IS NOT NULL AND trans_date_trans_time < TIMESTAMP '2020-10-01'
GROUP BY is_fraud
