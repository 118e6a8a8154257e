-- A select list: four rates to 4 decimals, 0 where undefined.
coalesce(round(10000 * tp / nullif(tp + fp, 0)) / 10000, 0) AS precision_score,
coalesce(round(10000 * tp / nullif(tp + fn, 0)) / 10000, 0) AS recall_score,
coalesce(round(20000 * tp / nullif(2 * tp + fp + fn, 0)) / 10000, 0) AS f1_score,
coalesce(round(10000 * (tp + tn) / nullif(tp + fp + fn + tn, 0)) / 10000, 0) AS accuracy
