-- uses: dated_enrollments
WITH training AS (
    SELECT * EXCLUDE (enrolled_on) FROM dated_enrollments WHERE enrolled_on < DATE '2025-10-01'
), lists AS (
    WITH enrollments AS (FROM training)
    FROM ({{recommend_all_learners}})
), targets AS (
    SELECT user_id, course_id
    FROM dated_enrollments SEMI JOIN courses USING (course_id)
    WHERE enrolled_on >= DATE '2025-10-01'
    EXCEPT
    SELECT user_id, course_id FROM training
)
SELECT cluster_id, count(*) AS users_evaluated, sum(found)::BIGINT AS hits, avg((found > 0)::INT) AS hit_rate,
       sum(found) / (5 * count(*)) AS precision_at_5, avg(found / wanted) AS recall_at_5,
       avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
FROM (
    SELECT user_id, count(*) AS wanted, count(list_rank) AS found, min(list_rank) AS first_hit
    FROM targets
    LEFT JOIN lists USING (user_id, course_id)
    GROUP BY user_id
)
JOIN learner_clusters USING (user_id)
GROUP BY cluster_id
