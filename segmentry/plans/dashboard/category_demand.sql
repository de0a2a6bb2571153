SELECT course_category, count(*) AS enrollment_count,
       row_number() OVER (ORDER BY count(*), course_category)::INT AS sort_position
FROM enrollments
JOIN courses USING (course_id)
WHERE course_category IS NOT NULL
GROUP BY course_category
