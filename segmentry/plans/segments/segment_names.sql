-- uses: cluster_means
WITH one AS (
    SELECT cluster_id, 'Premium / Career-Focused Learners' AS name
    FROM cluster_means ORDER BY round(avg_spend, 9) DESC, cluster_id LIMIT 1
), two AS (
    FROM one UNION ALL
    (SELECT cluster_id, 'Explorers (Multi-Category Learners)' FROM cluster_means ANTI JOIN one USING (cluster_id)
     ORDER BY round(diversity_score, 12) DESC, cluster_id LIMIT 1)
), three AS (
    FROM two UNION ALL
    (SELECT cluster_id, 'Deep Specialists' FROM cluster_means ANTI JOIN two USING (cluster_id)
     ORDER BY round(depth_index, 12) DESC, cluster_id LIMIT 1)
), four AS (
    FROM three UNION ALL
    (SELECT cluster_id, 'Casual / Low-Engagement Learners' FROM cluster_means ANTI JOIN three USING (cluster_id)
     ORDER BY total_courses, cluster_id LIMIT 1)
)
SELECT cluster_id,
       coalesce(name, format('Balanced Learners (Segment {})', rank() OVER (PARTITION BY name ORDER BY cluster_id)))
           AS segment_name,
       learner_count,
       coalesce((avg_spend - avg(avg_spend) OVER ()) / nullif(stddev_pop(avg_spend) OVER (), 0), 0) AS z_avg_spend,
       coalesce((diversity_score - avg(diversity_score) OVER ()) / nullif(stddev_pop(diversity_score) OVER (), 0), 0)
           AS z_diversity_score,
       coalesce((depth_index - avg(depth_index) OVER ()) / nullif(stddev_pop(depth_index) OVER (), 0), 0)
           AS z_depth_index,
       coalesce((total_courses - avg(total_courses) OVER ()) / nullif(stddev_pop(total_courses) OVER (), 0), 0)
           AS z_total_courses
FROM cluster_means
LEFT JOIN four USING (cluster_id)
