-- uses: dated_enrollments
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, cohort_start) AS cohort_size
    FROM (
        SELECT user_id, cluster_id, date_trunc('quarter', min(enrolled_on))::DATE AS cohort_start
        FROM dated_enrollments
        JOIN learner_clusters USING (user_id)
        GROUP BY user_id, cluster_id
    )
)
SELECT cluster_id, cohort_start, (date_diff('month', cohort_start, enrolled_on) // 3)::INT AS quarters_since,
       count(DISTINCT user_id) AS active_learners, cohort_size, active_learners / cohort_size AS retention
FROM dated_enrollments
JOIN cohorts USING (user_id)
WHERE enrolled_on IS NOT NULL
GROUP BY cluster_id, cohort_start, quarters_since, cohort_size
