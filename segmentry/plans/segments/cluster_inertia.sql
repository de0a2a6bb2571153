-- uses: nearest_centre_assignment
SELECT cluster_id, count(*) AS learner_count, sum(distance ^ 2) AS inertia,
       avg(distance) AS mean_distance, max(distance) AS max_distance
FROM nearest_centre_assignment
GROUP BY ROLLUP (cluster_id)
