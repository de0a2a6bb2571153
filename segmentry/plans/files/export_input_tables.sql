-- uses: table_shapes
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'learners' AS table_name, count(nullif(COLUMNS(*)::VARCHAR, '')) FROM learners
    UNION ALL BY NAME
    SELECT 'courses' AS table_name, count(nullif(COLUMNS(*)::VARCHAR, '')) FROM courses
    UNION ALL BY NAME
    SELECT 'enrollments' AS table_name, count(nullif(COLUMNS(* EXCLUDE (received_at))::VARCHAR, '')) FROM enrollments
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
JOIN table_shapes USING (table_name)
