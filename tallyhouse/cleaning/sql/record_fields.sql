-- One row for each field of each well-formed record.
SELECT line_no, table_name, generate_subscripts(fields, 1) AS place,
       unnest(headings) AS column_name, unnest(kinds) AS kind, unnest(fields) AS field
FROM split_records
WHERE shape = 'ok'
