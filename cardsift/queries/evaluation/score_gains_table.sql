WITH banded AS (
    SELECT actual_fraud, 1 + 100 * (rank() OVER (ORDER BY fraud_probability DESC) - 1) // count(*) OVER () AS band
    FROM scored_transactions
    WHERE actual_fraud IN (0, 1) AND fraud_probability IS NOT NULL
),
bands AS (SELECT band::INTEGER AS percent_band, count(*) AS row_count, sum(actual_fraud)::BIGINT AS frauds FROM banded GROUP BY 1)
SELECT *, (sum(row_count) OVER so_far)::BIGINT AS cumulative_rows, (sum(frauds) OVER so_far)::BIGINT AS cumulative_frauds,
       cumulative_frauds / nullif(sum(frauds) OVER (), 0) AS captured_share,
       captured_share / (cumulative_rows / sum(row_count) OVER ()) AS lift
FROM bands
WINDOW so_far AS (ORDER BY percent_band)
