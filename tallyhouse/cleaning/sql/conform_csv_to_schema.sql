-- Each record's verdict, and its leftmost field that cannot be loaded.
WITH faults AS (
    SELECT line_no, column_name, if(kind IN ('id', 'state'), 'too_long', 'bad_value') AS fault
    FROM record_fields
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'id' THEN length(field) <= 40
        WHEN 'state' THEN length(field) <= 2
        WHEN 'integer' THEN regexp_full_match(field, '-?\d+(\.0+)?')
            AND try_cast(field AS INT) IS NOT NULL
        WHEN 'decimal' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND length(ltrim(split_part(field, '.', 1), '-0')) <= 15
        WHEN 'time' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND try_strptime(field, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        ELSE true END
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY place) = 1
)
SELECT line_no, table_name, coalesce(fault, shape) AS verdict, column_name AS bad_column
FROM split_records
LEFT JOIN faults USING (line_no)
