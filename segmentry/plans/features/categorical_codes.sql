-- uses: learner_features
SELECT feature_name, feature_value,
       (row_number() OVER (PARTITION BY feature_name ORDER BY feature_value) - 1)::INT AS code,
       count(*) AS learner_count
FROM (
    SELECT unnest(['gender', 'preferred_category', 'preferred_level']) AS feature_name,
           unnest([coalesce(gender, 'nan'), preferred_category, preferred_level]) AS feature_value
    FROM learner_features
    WHERE age IS NOT NULL
)
GROUP BY feature_name, feature_value
