-- uses: dated_enrollments
SELECT user_id, course_id, count(*) AS enrollment_count, min(enrolled_on) AS first_enrolled_on
FROM dated_enrollments
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id
