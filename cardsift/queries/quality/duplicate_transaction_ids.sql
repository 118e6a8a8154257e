WITH versions AS (SELECT *, count(*) AS copies FROM card_transactions WHERE trans_num IS NOT NULL GROUP BY ALL)
SELECT trans_num AS transaction_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       count(*) > 1 AS conflicting, min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time,
       min(amt) AS min_amount, max(amt) AS max_amount
FROM versions
GROUP BY trans_num
HAVING sum(copies) > 1
