-- The mean vector of each stored cluster, one row per coordinate.
-- uses: scaled_values
SELECT cluster_id, feature_name, favg(z) AS centre
FROM scaled_values
JOIN learner_clusters USING (user_id)
GROUP BY cluster_id, feature_name
