SELECT cluster_id, course_id, count(*) AS peer_popularity, max(received_at) AS last_received_at
FROM enrollments
JOIN learner_clusters USING (user_id)
WHERE course_id IS NOT NULL
GROUP BY cluster_id, course_id
