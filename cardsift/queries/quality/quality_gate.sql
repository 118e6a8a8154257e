SELECT count(*) AS total_rows, count(DISTINCT trans_num) AS unique_transactions,
       total_rows - unique_transactions AS duplicate_rows,
       count(*) FILTER (amt < 0) AS negative_amounts, count(*) - count(cc_num) AS null_customers,
       negative_amounts + null_customers = 0 AS passed, duplicate_rows > 0 AS duplicate_warning
FROM card_transactions
WHERE trans_num IS NOT NULL
