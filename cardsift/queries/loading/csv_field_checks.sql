-- One row per data line of an accepted file and required column.
WITH lines AS (${split_csv_lines}),
required AS (SELECT column_name AS name, column_type AS kind FROM (DESCRIBE card_transactions)),
accepted AS (
    SELECT file_name, fields AS header FROM lines
    WHERE line_no = 1 AND list_has_all(fields, (SELECT list(name) FROM required))
),
cells AS (
    SELECT file_name, line_no, line_text, header, fields,
           unnest((SELECT list(required) FROM required), recursive := true)
    FROM lines JOIN accepted USING (file_name)
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, line_no, line_text, name,
       coalesce(len(fields) = len(header), false) AS well_formed,
       fields[list_position(header, name)] AS cell,
       cell = '' OR coalesce(CASE kind
           WHEN 'VARCHAR' THEN true
           WHEN 'INTEGER' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
           WHEN 'BIGINT' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
           WHEN 'DOUBLE' THEN regexp_full_match(cell, '[\d.eE+-]+') AND isfinite(try_cast(cell AS DOUBLE))
           WHEN 'DATE' THEN strftime(try_cast(cell AS DATE), '%Y-%m-%d') = cell
           ELSE strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell
       END, false) AS valid
FROM cells
