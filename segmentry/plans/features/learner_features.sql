-- uses: buyer_activity, buyer_level_mix, buyer_preferences
SELECT user_id, user_name, age, gender,
       coalesce(a.total_courses, 0) AS total_courses,
       coalesce(a.total_categories, 0) AS total_categories,
       coalesce(a.avg_spend, 0) AS avg_spend,
       coalesce(a.total_spend, 0)::DOUBLE AS total_spend,
       coalesce(a.avg_rating, 0) AS avg_rating,
       coalesce(round_even(a.total_categories / (SELECT nullif(count(DISTINCT course_category), 0) FROM courses)
                           * 1000, 0) / 1000, 0) AS diversity_score,
       coalesce(m.depth_index, 0) AS depth_index,
       coalesce(p.preferred_category, 'None') AS preferred_category,
       coalesce(p.preferred_level, 'None') AS preferred_level,
       CASE WHEN first_enrolled_on IS NULL THEN 0
            ELSE round_even(greatest(last_enrolled_on - first_enrolled_on, 1) / greatest(a.total_courses, 1) * 10, 0)
                 / 10 END AS cadence_days
FROM learners
LEFT JOIN buyer_activity a USING (user_id)
LEFT JOIN buyer_level_mix m USING (user_id)
LEFT JOIN buyer_preferences p USING (user_id)
