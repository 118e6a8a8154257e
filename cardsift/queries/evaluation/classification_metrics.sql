SELECT grouping(merchant_category) = 1 AS is_total, merchant_category, ${confusion_cells},
       count(*) - tp - fp - fn - tn AS unusable_rows,
       round(10000 * tp / nullif(tp + fp, 0)) / 10000 AS precision_score,
       round(10000 * tp / nullif(tp + fn, 0)) / 10000 AS recall_score,
       round(20000 * nullif(tp, 0) / (2 * tp + fp + fn)) / 10000 AS f1_score,
       round(10000 * (tp + tn) / nullif(tp + fp + fn + tn, 0)) / 10000 AS accuracy,
       round(10000 * tn / nullif(tn + fp, 0)) / 10000 AS specificity
FROM scored_transactions
GROUP BY ROLLUP (merchant_category)
