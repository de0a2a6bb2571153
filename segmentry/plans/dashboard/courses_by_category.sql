SELECT course_category, count(*) AS course_count
FROM courses
WHERE course_category IS NOT NULL
GROUP BY course_category
