SELECT * EXCLUDE (merchant_category, alert_sent), ${risk_category} AS risk_category, false AS alert_sent
FROM scored_transactions
