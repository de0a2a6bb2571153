-- uses: enriched_enrollments
SELECT grouping(course_category, course_type, course_level)::INT AS rolled_up,
       course_category, course_type, course_level, count(*) AS enrollment_count,
       count(DISTINCT user_id) AS active_learners, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       avg(amount) AS avg_amount
FROM enriched_enrollments
GROUP BY CUBE (course_category, course_type, course_level)
HAVING count(*) > 0
