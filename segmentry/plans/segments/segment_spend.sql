-- uses: segment_names, cluster_means
SELECT segment_name, avg_spend
FROM segment_names
JOIN cluster_means USING (cluster_id)
