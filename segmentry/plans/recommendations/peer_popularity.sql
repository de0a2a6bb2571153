SELECT cluster_id, course_id, count(*) AS peer_popularity, count(DISTINCT user_id) AS buyer_count,
       row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, course_id)::INT AS popularity_rank
FROM enrollments
JOIN learner_clusters USING (user_id)
WHERE course_id IS NOT NULL
GROUP BY cluster_id, course_id
