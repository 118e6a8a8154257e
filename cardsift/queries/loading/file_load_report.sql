WITH required AS (SELECT list(column_name ORDER BY column_name) AS names FROM (DESCRIBE card_transactions)),
files AS (
    SELECT file_name, (SELECT names FROM required) AS names,
           coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
           count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM (${split_csv_lines})
    GROUP BY file_name
),
checked AS (
    SELECT file_name, bool_and(well_formed AND valid) AS loaded,
           any_value(try_cast(cell AS INTEGER)) FILTER (name = 'is_fraud') AS is_fraud
    FROM (${csv_field_checks})
    GROUP BY file_name, line_no
)
SELECT file_name, list_has_all(header, names) AS accepted,
       coalesce(array_to_string([name FOR name IN names IF NOT list_contains(header, name)], ','), '') AS missing_columns,
       len([name FOR name IN header IF NOT list_contains(names, name)])::INTEGER AS extra_columns,
       data_lines, count(*) FILTER (loaded) AS rows_loaded, count(*) FILTER (NOT loaded) AS rows_rejected,
       100 * avg(is_fraud) FILTER (loaded) AS fraud_rate_pct
FROM files LEFT JOIN checked USING (file_name)
GROUP BY file_name, header, names, data_lines
