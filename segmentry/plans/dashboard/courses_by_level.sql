SELECT course_level, count(*) AS course_count
FROM courses
WHERE course_level IS NOT NULL
GROUP BY course_level
