SELECT course_category, count(*) AS course_count, list(course_id ORDER BY course_id) AS course_ids
FROM courses
WHERE course_category IS NOT NULL
GROUP BY course_category
