-- uses: dated_enrollments
SELECT e.user_id, e.course_id, e.enrolled_on, e.amount, e.received_at,
       c.course_category, c.course_type, c.course_level, c.course_rating,
       c.course_id IS NOT NULL AS in_catalog
FROM dated_enrollments e
LEFT JOIN courses c ON c.course_id = e.course_id
