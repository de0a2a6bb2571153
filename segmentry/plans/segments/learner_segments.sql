-- uses: segment_names
SELECT user_id, cluster_id, segment_name
FROM learner_clusters
LEFT JOIN segment_names USING (cluster_id)
