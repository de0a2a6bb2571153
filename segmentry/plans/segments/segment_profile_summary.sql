-- uses: segment_names, cluster_means
SELECT segment_name,
       round_even(round_even(COLUMNS(* EXCLUDE (segment_name, learner_count)) * 1e6, 0) / 1e4, 0) / 100,
       learner_count
FROM (
    SELECT segment_name, m.* EXCLUDE (cluster_id)
    FROM cluster_means m
    JOIN segment_names USING (cluster_id)
)
