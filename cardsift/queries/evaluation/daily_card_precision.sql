WITH cards AS (
    SELECT transaction_timestamp::DATE AS day, bool_or(actual_fraud = 1) FILTER (actual_fraud IN (0, 1)) AS defrauded,
           row_number() OVER (PARTITION BY day ORDER BY max(fraud_probability) DESC, customer_id) <= 10 AS checked
    FROM scored_transactions
    WHERE customer_id IS NOT NULL AND fraud_probability IS NOT NULL
    GROUP BY day, customer_id
)
SELECT day, count(*) AS active_cards, count(*) FILTER (defrauded) AS defrauded_cards,
       count(*) FILTER (checked) AS checked_cards, count(*) FILTER (checked AND defrauded) AS found_cards,
       count(*) FILTER (checked AND defrauded IS NULL) AS unknown_cards,
       found_cards / nullif(checked_cards - unknown_cards, 0) AS card_precision,
       found_cards / nullif(defrauded_cards, 0) AS card_recall
FROM cards
GROUP BY day
