WITH binned AS (
    SELECT date_trunc('month', trans_date_trans_time)::DATE AS month_start,
           unnest(['transaction_amount', 'hour_of_day', 'merchant_category']) AS feature,
           unnest([list_sum([(amt >= bound)::INTEGER FOR bound IN [0, 10, 25, 50, 100, 250, 500]])::VARCHAR,
                   hour(trans_date_trans_time)::VARCHAR, category]) AS bin
    FROM card_transactions
    WHERE trans_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
),
months AS (SELECT month_start, feature, count(*) AS row_count FROM binned GROUP BY ALL),
training AS (
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM binned
    WHERE month_start < DATE '2020-10-01'
    GROUP BY feature, bin
),
shares AS (
    SELECT month_start, feature, row_count, bin, greatest(max(actual), 0.0001) AS a, greatest(max(expected), 0.0001) AS e
    FROM (
        SELECT months.*, bin, count(*) / row_count AS actual, NULL AS expected
        FROM binned JOIN months USING (month_start, feature)
        GROUP BY 1, 2, 3, 4
        UNION ALL
        SELECT months.*, bin, NULL, share FROM training JOIN months USING (feature)
    )
    GROUP BY 1, 2, 3, 4
)
SELECT month_start, feature, row_count, CASE WHEN EXISTS (FROM training) THEN sum((a - e) * ln(a / e)) END AS psi
FROM shares
GROUP BY 1, 2, 3
