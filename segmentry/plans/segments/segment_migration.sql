-- uses: nearest_centre_assignment, segment_names, learner_features
SELECT stored_cluster_id, a.cluster_id, origin.segment_name AS from_segment, goal.segment_name AS to_segment,
       count(*) AS learner_count, count(*) / sum(count(*)) OVER (PARTITION BY stored_cluster_id) AS from_share,
       sum(total_spend) AS total_spend
FROM nearest_centre_assignment a
JOIN learner_features USING (user_id)
LEFT JOIN segment_names origin ON origin.cluster_id = a.stored_cluster_id
LEFT JOIN segment_names goal ON goal.cluster_id = a.cluster_id
GROUP BY stored_cluster_id, a.cluster_id, from_segment, to_segment
