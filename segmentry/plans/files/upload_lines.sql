-- Every line of every upload with its unquoted fields, which are null if the line is wrongly quoted.
SELECT upload_id, file_name, uploaded_at, line_no::INT AS line_no, line,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (csv_text),
               string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10))
                   AS lines
        FROM csv_uploads
    )
)
