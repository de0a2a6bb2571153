SELECT coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
       avg(amount) AS avg_amount,
       count(DISTINCT user_id) AS active_learners,
       (SELECT count(*) FROM learners) AS registered_learners,
       (SELECT count(*) FROM courses) AS course_count,
       count(*) AS enrollment_count,
       (SELECT count(DISTINCT cluster_id) FROM learner_clusters JOIN learners USING (user_id)) AS segment_count
FROM enrollments
