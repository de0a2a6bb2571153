-- uses: dated_enrollments
SELECT table_name, check_name, failing_rows, total_rows
FROM (
    SELECT 'enrollments' AS table_name, count(*) AS total_rows,
           count(*) FILTER (user_id IS NULL) AS missing_user,
           count(*) FILTER (course_id IS NULL) AS missing_course,
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM learners)) AS unknown_user,
           count(course_id) FILTER (course_id NOT IN (SELECT course_id FROM courses)) AS unknown_course,
           count(*) FILTER (enrolled_on IS NULL) AS undated,
           count(*) FILTER (amount IS NULL) AS missing_amount,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) - count(DISTINCT (user_id, course_id, transaction_date, amount)) AS repeated
    FROM dated_enrollments
    UNION ALL BY NAME
    SELECT 'learners' AS table_name, count(*) AS total_rows,
           count(*) FILTER (age IS NULL) AS missing_age,
           count(*) FILTER (NOT EXISTS (FROM enrollments e WHERE e.user_id = l.user_id)) AS no_enrollment,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM learner_clusters)) AS no_cluster
    FROM learners l
    UNION ALL BY NAME
    SELECT 'courses' AS table_name, count(*) AS total_rows,
           count(*) FILTER (course_category IS NULL) AS missing_category,
           count(*) FILTER (course_rating IS NULL) AS missing_rating,
           count(*) - count(*) FILTER (course_level IN ('Beginner', 'Intermediate', 'Advanced')) AS unknown_level
    FROM courses
    UNION ALL BY NAME
    SELECT 'learner_clusters' AS table_name, count(*) AS total_rows,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM learners)) AS unknown_user
    FROM learner_clusters
) UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
