WITH means AS (
    SELECT t, is_fraud,
           abs(avg(amt) OVER (PARTITION BY cc_num)
               - avg(amt) OVER (PARTITION BY cc_num ORDER BY t RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)) AS gap,
           avg(is_fraud) OVER (PARTITION BY merchant) AS whole_rate,
           avg(is_fraud) OVER (PARTITION BY merchant ORDER BY t RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS prior_rate,
           gap IS NOT NULL AND prior_rate IS NOT NULL AS comparable
    FROM (${card_timeline})
    WHERE merchant IS NOT NULL AND amt IS NOT NULL AND is_fraud IN (0, 1)
)
SELECT date_trunc('month', t)::DATE AS month_start, is_fraud, count(*) AS row_count,
       count(*) FILTER (comparable) AS comparable_rows, avg(gap) FILTER (comparable) AS avg_customer_gap,
       avg(whole_rate) FILTER (comparable) AS avg_whole_merchant_rate,
       avg(prior_rate) FILTER (comparable) AS avg_prior_merchant_rate
FROM means
GROUP BY 1, 2
