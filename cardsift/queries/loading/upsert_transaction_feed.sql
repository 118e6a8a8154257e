WITH winners AS (
    SELECT * EXCLUDE (feed_id, arrived_at) FROM transaction_feed
    WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY arrived_at DESC, feed_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM card_transactions ANTI JOIN winners USING (trans_num)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN card_transactions USING (trans_num)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN card_transactions USING (trans_num)
