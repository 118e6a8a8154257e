-- An expression: the three-tier category of fraud_probability.
if(fraud_probability > 0.8, 'high_risk', if(fraud_probability > 0.5, 'medium_risk', 'low_risk'))
