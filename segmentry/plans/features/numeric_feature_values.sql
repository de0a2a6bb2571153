-- One row per learner and numeric feature, nulls included.
-- uses: learner_features
SELECT user_id,
       unnest(['age', 'total_courses', 'total_categories', 'avg_spend', 'total_spend', 'avg_rating',
               'diversity_score', 'depth_index', 'cadence_days']) AS feature_name,
       unnest([age, total_courses, total_categories, avg_spend, total_spend, avg_rating,
               diversity_score, depth_index, cadence_days]) AS value
FROM learner_features
