-- uses: enriched_enrollments
SELECT user_id,
       count(*) FILTER (course_level = 'Beginner') AS beginner,
       count(*) FILTER (course_level = 'Intermediate') AS intermediate,
       count(*) FILTER (course_level = 'Advanced') AS advanced,
       count(*) - beginner - intermediate - advanced AS other_level,
       round_even((advanced + 5e-1 * intermediate) / greatest(beginner + intermediate + advanced, 1) * 1000, 0)
           / 1000 AS depth_index
FROM enriched_enrollments
WHERE user_id IS NOT NULL
GROUP BY user_id
