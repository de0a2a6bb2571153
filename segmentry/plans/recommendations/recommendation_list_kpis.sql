-- uses: top_candidates
SELECT user_id, count(course_id) AS recommendation_count, avg(course_rating) AS avg_rating, max(score) AS top_score
FROM learner_clusters
LEFT JOIN top_candidates USING (user_id)
GROUP BY user_id
