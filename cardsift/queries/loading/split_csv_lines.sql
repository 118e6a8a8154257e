-- Every delivered line with its unquoted fields; null where a quote stays open.
SELECT *,
       CASE WHEN regexp_full_match(line_text, '[^"]*("[^"]*"[^"]*)*') THEN
           [CASE WHEN piece LIKE '"%",' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
            FOR piece IN regexp_extract_all(line_text || ',', '(?:[^,"]|"[^"]*")*,')]
       END AS fields
FROM landing_csv_lines
