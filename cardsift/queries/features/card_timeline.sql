-- The transactions that can be placed in a card's history.
SELECT *, trans_date_trans_time AS t
FROM card_transactions
WHERE trans_num IS NOT NULL AND cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
