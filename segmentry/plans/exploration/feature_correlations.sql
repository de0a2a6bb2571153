-- uses: numeric_feature_values
WITH names AS (
    SELECT ['age', 'total_courses', 'total_categories', 'avg_spend', 'total_spend', 'avg_rating',
            'diversity_score', 'depth_index', 'cadence_days'] AS features
)
SELECT feature_a, feature_b, nullif(corr(a.value, b.value), 'NaN') AS correlation,
       count(a.value + b.value) AS learner_count
FROM (SELECT feature_a, unnest(features) AS feature_b FROM (SELECT unnest(features) AS feature_a, features FROM names))
LEFT JOIN (numeric_feature_values a JOIN numeric_feature_values b USING (user_id))
    ON a.feature_name = feature_a AND b.feature_name = feature_b
GROUP BY feature_a, feature_b
