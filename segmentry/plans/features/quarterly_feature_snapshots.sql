-- uses: enriched_enrollments
WITH known AS (
    SELECT snapshot_date, e.*,
           count(course_category) OVER category AS category_rows, min(enrolled_on) OVER category AS category_since,
           count(course_level) OVER level AS level_rows, min(enrolled_on) OVER level AS level_since
    FROM (
        SELECT DISTINCT (date_trunc('quarter', received_at) + INTERVAL 3 MONTH)::DATE - 1 AS snapshot_date
        FROM enrollments
    )
    JOIN enriched_enrollments e ON e.received_at::DATE <= snapshot_date
    WHERE user_id IN (SELECT user_id FROM learners)
    WINDOW category AS (PARTITION BY snapshot_date, user_id, course_category),
           level AS (PARTITION BY snapshot_date, user_id, course_level)
)
SELECT snapshot_date, user_id,
       count(DISTINCT course_id) AS total_courses,
       count(DISTINCT course_category) AS total_categories,
       coalesce(avg(amount), 0) AS avg_spend,
       coalesce(sum(amount), 0)::DOUBLE AS total_spend,
       coalesce(avg(course_rating), 0) AS avg_rating,
       round_even(total_categories / (SELECT greatest(count(DISTINCT course_category), 1) FROM courses) * 1000, 0)
           / 1000 AS diversity_score,
       coalesce(round_even(avg(CASE course_level WHEN 'Beginner' THEN 0e0 WHEN 'Intermediate' THEN 5e-1
                                                 WHEN 'Advanced' THEN 1e0 END) * 1000, 0) / 1000, 0) AS depth_index,
       coalesce(first(course_category ORDER BY category_rows DESC, category_since, course_category), 'None')
           AS preferred_category,
       coalesce(first(course_level ORDER BY level_rows DESC, level_since, course_level), 'None') AS preferred_level,
       CASE WHEN min(enrolled_on) IS NULL THEN 0
            ELSE round_even(greatest(max(enrolled_on) - min(enrolled_on), 1) / greatest(total_courses, 1) * 10, 0)
                 / 10 END AS cadence_days
FROM known
GROUP BY snapshot_date, user_id
