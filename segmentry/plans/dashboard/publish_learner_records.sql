-- uses: learner_segments, learner_features, enriched_enrollments
SELECT s.user_id, l.user_name, l.age, l.gender,
       CASE WHEN l.user_id IS NULL THEN 'N/A' ELSE email END AS email,
       cluster_id, segment_name, total_courses, total_spend, avg_rating, diversity_score,
       coalesce(history, []) AS history
FROM learner_segments s
LEFT JOIN learners l ON l.user_id = s.user_id
LEFT JOIN learner_features f ON f.user_id = s.user_id
LEFT JOIN (
    SELECT user_id,
           list(struct_pack(enrolled_on, course_id, course_category, course_level, course_type, amount)
                ORDER BY enrolled_on DESC NULLS LAST, course_id NULLS LAST, amount NULLS LAST) AS history
    FROM enriched_enrollments
    GROUP BY user_id
) h ON h.user_id = s.user_id
