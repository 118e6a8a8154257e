WITH kinds AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE card_transactions)),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM card_transactions) ON COLUMNS(*) INTO NAME column_name VALUE cell
),
tally AS (
    SELECT column_name, CASE WHEN cell = '-0.0' AND NOT is_text THEN '0.0' ELSE cell END AS value, count(*) AS n
    FROM cells JOIN kinds USING (column_name)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM card_transactions) AS row_count,
       ((SELECT count(*) FROM card_transactions) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n), 0) AS top_value_rows,
       CASE WHEN is_text THEN coalesce(max(n) FILTER (value = ''), 0) END AS empty_count,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM kinds LEFT JOIN tally USING (column_name)
GROUP BY column_name, is_text
