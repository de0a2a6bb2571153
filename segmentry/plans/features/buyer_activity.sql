-- uses: enriched_enrollments
SELECT user_id,
       count(*) AS enrollment_count,
       count(DISTINCT course_id) AS total_courses,
       count(DISTINCT course_category) AS total_categories,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend,
       avg(amount) AS avg_spend,
       avg(course_rating) AS avg_rating,
       min(enrolled_on) AS first_enrolled_on,
       max(enrolled_on) AS last_enrolled_on
FROM enriched_enrollments
WHERE user_id IS NOT NULL
GROUP BY user_id
