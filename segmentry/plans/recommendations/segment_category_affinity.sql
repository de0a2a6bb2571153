SELECT cluster_id, course_category, count(*) AS enrollment_count, count(DISTINCT user_id) AS buyer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS cluster_share,
       cluster_share / (sum(count(*)) OVER (PARTITION BY course_category) / sum(count(*)) OVER ()) AS lift
FROM enrollments
JOIN learner_clusters USING (user_id)
JOIN courses USING (course_id)
WHERE course_category IS NOT NULL
GROUP BY cluster_id, course_category
