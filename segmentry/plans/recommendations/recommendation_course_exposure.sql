-- uses: top_candidates
SELECT course_id, course_category, count(user_id) AS times_recommended, count(*) FILTER (list_rank = 1) AS times_first,
       count(DISTINCT cluster_id) AS clusters_reached, avg(score) AS mean_score,
       count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS exposure_share
FROM courses
LEFT JOIN top_candidates USING (course_id)
GROUP BY course_id, course_category
