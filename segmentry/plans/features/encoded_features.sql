-- uses: learner_features
SELECT user_id, age::DOUBLE AS age, total_courses::DOUBLE AS total_courses,
       total_categories::DOUBLE AS total_categories,
       avg_spend, total_spend, avg_rating, diversity_score, depth_index, cadence_days,
       dense_rank() OVER (ORDER BY coalesce(gender, 'nan')) - 1e0 AS gender,
       dense_rank() OVER (ORDER BY preferred_category) - 1e0 AS preferred_category,
       dense_rank() OVER (ORDER BY preferred_level) - 1e0 AS preferred_level
FROM learner_features
WHERE age IS NOT NULL
