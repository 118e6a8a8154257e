SELECT count(*) AS rows_loaded, round(100 * avg(is_fraud), 3) AS fraud_rate_pct FROM card_transactions
