-- uses: learner_features, learner_segments
SELECT nullif(user_id, '') AS user_id, nullif(user_name, '') AS user_name, age, nullif(gender, '') AS gender,
       cluster_id, segment_name,
       total_courses, total_categories, avg_spend, total_spend, avg_rating, diversity_score, depth_index,
       nullif(preferred_category, '') AS preferred_category, nullif(preferred_level, '') AS preferred_level,
       cadence_days
FROM learner_features
JOIN learner_segments USING (user_id)
