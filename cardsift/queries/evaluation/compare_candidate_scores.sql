WITH models AS (
    SELECT model_name, ${confusion_cells}, ${reported_rates},
           list_position(['baseline', 'with_velocity', 'with_customer_time', 'full_features'], model_name) AS preference
    FROM candidate_scores
    GROUP BY model_name
),
rejudged AS (
    SELECT model_name, threshold, actual_fraud, (fraud_probability >= threshold)::INTEGER AS predicted_fraud
    FROM (SELECT *, unnest(range(1, 10)) / 10 AS threshold FROM candidate_scores)
),
sweep AS (SELECT model_name, threshold, ${confusion_cells}, ${reported_rates} FROM rejudged GROUP BY 1, 2),
cutoffs AS (SELECT model_name, first(threshold ORDER BY f1_score DESC, threshold) AS best_threshold FROM sweep GROUP BY 1)
SELECT models.* EXCLUDE (preference),
       row_number() OVER (ORDER BY f1_score DESC, preference NULLS LAST, model_name) = 1 AS best_f1,
       row_number() OVER (ORDER BY recall_score DESC, preference NULLS LAST, model_name) = 1 AS best_recall,
       best_threshold
FROM models JOIN cutoffs USING (model_name)
