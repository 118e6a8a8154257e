SELECT * EXCLUDE (actual_fraud, predicted_fraud, alert_sent),
       if(fraud_probability >= 0.9, 'CRITICAL',
          if(fraud_probability >= 0.7, 'HIGH', if(fraud_probability >= 0.5, 'MEDIUM', 'LOW'))) AS risk_level
FROM scored_transactions
WHERE predicted_fraud = 1
