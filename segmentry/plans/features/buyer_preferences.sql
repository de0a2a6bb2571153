-- uses: enriched_enrollments
SELECT user_id,
       preferred_category, coalesce(category_rows, 0) AS category_rows,
       preferred_level, coalesce(level_rows, 0) AS level_rows
FROM (SELECT DISTINCT user_id FROM enrollments WHERE user_id IS NOT NULL)
LEFT JOIN (
    SELECT user_id, course_category AS preferred_category, count(*) AS category_rows
    FROM enriched_enrollments
    WHERE course_category IS NOT NULL
    GROUP BY user_id, course_category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(enrolled_on), course_category) = 1
) USING (user_id)
LEFT JOIN (
    SELECT user_id, course_level AS preferred_level, count(*) AS level_rows
    FROM enriched_enrollments
    WHERE course_level IS NOT NULL
    GROUP BY user_id, course_level
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(enrolled_on), course_level) = 1
) USING (user_id)
