SELECT 'learners' AS table_name, count(*) AS row_count, 5 AS column_count FROM learners
UNION ALL SELECT 'courses', count(*), 5 FROM courses
UNION ALL SELECT 'enrollments', count(*), 5 FROM enrollments
