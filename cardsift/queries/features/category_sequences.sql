WITH purchases AS (
    SELECT cc_num, t, trans_num, category, bool_or(is_fraud = 1) AS fraudulent
    FROM (${card_timeline})
    WHERE category IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, lag(category, 2) OVER card AS first_category, lag(category) OVER card AS second_category
    FROM purchases
    WINDOW card AS (PARTITION BY cc_num ORDER BY t, trans_num, category)
    QUALIFY t <= lag(t, 2) OVER card + INTERVAL 24 HOUR
)
SELECT first_category, second_category, category AS third_category, count(*) AS run_count,
       count(DISTINCT cc_num) AS customer_count, count(*) FILTER (fraudulent) AS fraud_runs,
       fraud_runs / run_count AS fraud_rate
FROM runs
GROUP BY first_category, second_category, category
