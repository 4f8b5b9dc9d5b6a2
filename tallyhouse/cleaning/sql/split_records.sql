-- Each CSV record's shape, and its fields with missing values as null.
WITH unquoted AS (
    SELECT *,
           regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS is_well_quoted,
           [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(csv_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)]
               AS cells
    FROM csv_records
    JOIN record_layouts USING (table_name)
)
SELECT line_no, table_name, headings, kinds,
       CASE WHEN NOT is_well_quoted OR len(cells) <> len(headings) THEN 'malformed'
            WHEN cells = headings THEN 'header'
            ELSE 'ok'
       END AS shape,
       [if(cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cell)
        FOR cell IN cells] AS fields
FROM unquoted
