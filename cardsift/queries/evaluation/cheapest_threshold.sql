WITH levels AS (
    SELECT fraud_probability AS threshold, count(*) AS n, sum(actual_fraud) AS frauds,
           sum(actual_fraud * round(transaction_amount * 100)) AS cents
    FROM scored_transactions
    WHERE actual_fraud IN (0, 1) AND fraud_probability IS NOT NULL AND transaction_amount > 0
    GROUP BY threshold
),
cutoffs AS (
    SELECT threshold, sum(n) OVER flagged AS n, sum(frauds) OVER flagged AS frauds,
           sum(cents) OVER flagged AS caught, sum(cents) OVER () AS at_stake
    FROM levels
    WINDOW flagged AS (ORDER BY threshold DESC)
    UNION ALL
    SELECT NULL, 0, 0, 0, sum(cents) FROM levels HAVING count(*) > 0
)
SELECT review_cost::DOUBLE AS review_cost, threshold, n::BIGINT AS flagged_rows, frauds::BIGINT AS caught_frauds,
       caught / 100 AS caught_amount, (at_stake - caught) / 100 AS missed_amount,
       (caught - 100 * review_cost * n) / 100 AS net_saving
FROM (SELECT *, unnest([1, 5, 25, 100]) AS review_cost FROM cutoffs)
QUALIFY row_number() OVER (PARTITION BY review_cost ORDER BY net_saving DESC, threshold DESC NULLS FIRST) = 1
