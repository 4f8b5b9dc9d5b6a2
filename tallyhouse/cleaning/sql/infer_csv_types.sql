-- Each delivered column's counts and apparent type.
SELECT table_name, column_name,
       count(line_no) AS record_count,
       count(line_no) - count(field) AS missing_count,
       CASE WHEN record_count = 0 OR bool_or(NOT regexp_full_match(field, '-?\d+(\.\d+)?'))
                THEN 'text'
            WHEN missing_count > 0 OR bool_or(contains(field, '.')) THEN 'float'
            ELSE 'integer'
       END AS inferred_type
FROM (SELECT table_name, unnest(headings) AS column_name FROM record_layouts)
LEFT JOIN record_fields USING (table_name, column_name)
GROUP BY table_name, column_name
