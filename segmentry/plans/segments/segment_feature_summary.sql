-- uses: numeric_feature_values
SELECT cluster_id, feature_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM numeric_feature_values
JOIN learner_clusters USING (user_id)
GROUP BY cluster_id, feature_name
