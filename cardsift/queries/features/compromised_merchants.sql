WITH payments AS (
    SELECT *, min(t) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS first_fraud FROM (${card_timeline})
),
merchants AS (
    SELECT merchant AS merchant_name, count(DISTINCT cc_num) AS cards,
           count(DISTINCT cc_num) FILTER (first_fraud <= t + INTERVAL 30 DAY) AS victims
    FROM payments
    WHERE is_fraud = 0 AND merchant IS NOT NULL AND (first_fraud IS NULL OR t < first_fraud)
    GROUP BY merchant
),
shares AS (SELECT *, sum(victims) OVER () / sum(cards) OVER () AS share FROM merchants)
SELECT merchant_name, cards, victims, cards * share AS expected_victims,
       (victims - cards * share) / nullif(sqrt(cards * share * (1 - share)), 0) AS excess_z_score
FROM shares
