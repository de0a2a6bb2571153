-- One row per modelled learner and model input, with the input's moments and its scaled value.
-- uses: encoded_features
SELECT user_id, feature_name,
       avg(value) OVER feature AS mean,
       CASE WHEN min(value) OVER feature < max(value) OVER feature THEN stddev_pop(value) OVER feature END AS deviation,
       coalesce((value - mean) / deviation, 0) AS z
FROM encoded_features UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (user_id))))
WINDOW feature AS (PARTITION BY feature_name)
