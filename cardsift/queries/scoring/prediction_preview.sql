SELECT * FROM (${prediction_outcomes}) ORDER BY ALL LIMIT 20
