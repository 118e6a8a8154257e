SELECT model_name, (row_number() OVER newest_first)::INTEGER AS recency_rank, model_version, training_date, f1_score,
       f1_score - lead(f1_score) OVER newest_first AS f1_change
FROM (SELECT DISTINCT model_name, model_version, training_date, f1_score FROM model_registry)
WINDOW newest_first AS (PARTITION BY model_name ORDER BY training_date DESC, model_version DESC, f1_score DESC NULLS LAST)
