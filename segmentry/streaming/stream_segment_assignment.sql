-- uses: nearest_centre_assignment, segment_names
SELECT user_id, cluster_id, segment_name, distance
FROM learners
SEMI JOIN enrollments USING (user_id)
LEFT JOIN nearest_centre_assignment USING (user_id)
LEFT JOIN segment_names USING (cluster_id)
WHERE age IS NOT NULL
