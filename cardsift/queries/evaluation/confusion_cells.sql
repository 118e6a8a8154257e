-- A select list: the four cells of the confusion matrix.
count(*) FILTER (actual_fraud = 1 AND predicted_fraud = 1) AS tp,
count(*) FILTER (actual_fraud = 0 AND predicted_fraud = 1) AS fp,
count(*) FILTER (actual_fraud = 1 AND predicted_fraud = 0) AS fn,
count(*) FILTER (actual_fraud = 0 AND predicted_fraud = 0) AS tn
