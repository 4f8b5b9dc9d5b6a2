-- The well-formed review records, typed.
SELECT line_no, fields[1] AS review_id, fields[2] AS order_id,
       CASE WHEN regexp_full_match(fields[3], '-?\d+(\.0+)?') THEN try_cast(fields[3] AS INT)
       END AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message,
       CASE WHEN regexp_full_match(fields[6], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(fields[6], '%Y-%m-%d %H:%M:%S')
       END AS review_creation_date,
       CASE WHEN regexp_full_match(fields[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(fields[7], '%Y-%m-%d %H:%M:%S')
       END AS review_answer_timestamp
FROM split_records
WHERE table_name = 'order_reviews' AND shape = 'ok'
