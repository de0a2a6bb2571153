SELECT 'learners' AS table_name, *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM learners) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'courses', *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM courses) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'enrollments', *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM enrollments) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
