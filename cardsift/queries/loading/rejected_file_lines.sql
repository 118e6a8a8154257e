SELECT file_name, line_no,
       CASE WHEN well_formed THEN 'bad_value' ELSE 'bad_structure' END AS reason,
       string_agg(name, ',' ORDER BY name) FILTER (well_formed) AS bad_columns,
       line_text
FROM (${csv_field_checks})
WHERE NOT (well_formed AND valid)
GROUP BY file_name, line_no, line_text, well_formed
