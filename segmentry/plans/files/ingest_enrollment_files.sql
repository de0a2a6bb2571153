-- uses: accepted_lines
SELECT upload_id, line_no,
       fields[list_position(header, 'UserID')] AS user_id,
       fields[list_position(header, 'CourseID')] AS course_id,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_text >= '0001'
            THEN try_cast(day_text AS DATE) END AS enrolled_on,
       try_cast(regexp_extract(fields[list_position(header, 'Amount')], '^-?[0-9]{1,16}(\.[0-9]{1,2})?$')
                AS DECIMAL(18, 2)) AS amount
FROM (SELECT *, fields[list_position(header, 'TransactionDate')] AS day_text FROM accepted_lines)
WHERE file_name = 'transactions.csv' AND is_well_formed
