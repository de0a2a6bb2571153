-- uses: segment_names
SELECT cluster_id, segment_name, learner_count
FROM segment_names
