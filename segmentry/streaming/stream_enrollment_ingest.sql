-- uses: dated_enrollments
SELECT DISTINCT user_id, course_id, transaction_date, amount, enrolled_on,
       course_category, course_type, course_level, course_rating
FROM dated_enrollments
LEFT JOIN courses USING (course_id)
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
