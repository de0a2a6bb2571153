-- uses: upload_lines
SELECT upload_id, file_name, column_name, coalesce(list_contains(fields, column_name), false) AS is_present,
       bool_and(is_present) OVER (PARTITION BY upload_id) AS file_accepted
FROM upload_lines
JOIN (
    SELECT 'users.csv' AS file_name, unnest(['UserID', 'UserName', 'Age', 'Gender', 'Email']) AS column_name
    UNION ALL SELECT 'courses.csv', unnest(['CourseID', 'CourseCategory', 'CourseType', 'CourseLevel', 'CourseRating'])
    UNION ALL SELECT 'transactions.csv', unnest(['UserID', 'CourseID', 'TransactionDate', 'Amount'])
) USING (file_name)
WHERE line_no = 1
