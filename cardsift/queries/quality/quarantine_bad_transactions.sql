SELECT trans_num, cc_num, trans_date_trans_time, amt, is_fraud,
       concat_ws(',',
           CASE WHEN trans_num IS NULL THEN 'null_id' END,
           CASE WHEN count(trans_num) OVER (PARTITION BY trans_num) > 1 THEN 'duplicate_id' END,
           CASE WHEN cc_num IS NULL THEN 'null_customer' END,
           CASE WHEN trans_date_trans_time IS NULL THEN 'null_timestamp' END,
           CASE WHEN amt IS NULL THEN 'null_amount' WHEN amt < 0 THEN 'negative_amount' END,
           CASE WHEN is_fraud IS NULL THEN 'null_label' WHEN is_fraud NOT IN (0, 1) THEN 'bad_label' END
       ) AS broken_rules
FROM card_transactions
QUALIFY broken_rules <> ''
