SELECT trans_num AS transaction_id, cc_num AS customer_id, t AS transaction_timestamp,
       count(*) OVER (card RANGE INTERVAL 6 HOUR PRECEDING EXCLUDE CURRENT ROW) AS txns_last_6h,
       count(*) OVER (card RANGE INTERVAL 12 HOUR PRECEDING EXCLUDE CURRENT ROW) AS txns_last_12h,
       count(*) OVER (card RANGE INTERVAL 48 HOUR PRECEDING EXCLUDE CURRENT ROW) AS txns_last_48h,
       count(*) OVER (card RANGE INTERVAL 3 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_3d,
       count(*) OVER (card RANGE INTERVAL 30 DAY PRECEDING EXCLUDE CURRENT ROW) AS txns_last_30d
FROM (${card_timeline})
WINDOW card AS (PARTITION BY cc_num ORDER BY t)
