WITH genders AS (
    SELECT cc_num AS customer_id, gender AS stated FROM card_transactions WHERE gender IS NOT NULL GROUP BY cc_num, gender
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY count(*) DESC, gender) = 1
),
births AS (
    SELECT cc_num AS customer_id, dob FROM card_transactions WHERE dob IS NOT NULL GROUP BY cc_num, dob
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY count(*) DESC, dob) = 1
),
verdicts AS (
    SELECT *, year(transaction_timestamp) - year(dob) AS age
    FROM scored_transactions LEFT JOIN genders USING (customer_id) LEFT JOIN births USING (customer_id)
    WHERE actual_fraud IN (0, 1) AND predicted_fraud IN (0, 1)
)
SELECT coalesce(stated, 'unknown') AS gender,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 70 THEN '70_plus' WHEN age >= 50 THEN '50_69'
            WHEN age >= 30 THEN '30_49' ELSE 'under_30' END AS age_band,
       ${confusion_cells}, fp / nullif(fp + tn, 0) AS false_alarm_rate, fn / nullif(tp + fn, 0) AS miss_rate
FROM verdicts
GROUP BY 1, 2
