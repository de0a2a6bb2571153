-- uses: scaled_values, stored_centres
SELECT user_id, stored.cluster_id AS stored_cluster_id, nearest.cluster_id, distance
FROM (
    SELECT user_id, cluster_id, sqrt(fsum((z - centre) ^ 2)) AS distance
    FROM scaled_values
    JOIN stored_centres USING (feature_name)
    GROUP BY user_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster_id) = 1
) nearest
LEFT JOIN learner_clusters AS stored USING (user_id)
