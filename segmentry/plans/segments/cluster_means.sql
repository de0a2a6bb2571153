-- The size and mean features of each stored cluster.
-- uses: learner_features
SELECT cluster_id, avg(age) AS age, avg(total_courses) AS total_courses, avg(total_categories) AS total_categories,
       favg(avg_spend) AS avg_spend, favg(total_spend) AS total_spend, favg(avg_rating) AS avg_rating,
       favg(diversity_score) AS diversity_score, favg(depth_index) AS depth_index, favg(cadence_days) AS cadence_days,
       count(*) AS learner_count
FROM learner_features
JOIN learner_clusters USING (user_id)
GROUP BY cluster_id
