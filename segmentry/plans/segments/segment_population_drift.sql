-- uses: quarterly_feature_snapshots, categorical_codes, scaled_values, stored_centres
WITH encoded AS (
    SELECT s.* EXCLUDE (preferred_category, preferred_level), age,
           g.code AS gender, c.code AS preferred_category, v.code AS preferred_level
    FROM quarterly_feature_snapshots s
    JOIN learners l USING (user_id)
    JOIN categorical_codes g ON g.feature_name = 'gender' AND g.feature_value = coalesce(l.gender, 'nan')
    JOIN categorical_codes c ON c.feature_name = 'preferred_category' AND c.feature_value = s.preferred_category
    JOIN categorical_codes v ON v.feature_name = 'preferred_level' AND v.feature_value = s.preferred_level
    WHERE age IS NOT NULL
), labelled AS (
    SELECT snapshot_date, user_id, cluster_id
    FROM encoded UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (snapshot_date, user_id))))
    JOIN (SELECT feature_name, min(mean) AS mean, min(deviation) AS deviation FROM scaled_values GROUP BY ALL)
        USING (feature_name)
    JOIN stored_centres USING (feature_name)
    GROUP BY snapshot_date, user_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, user_id
                               ORDER BY fsum((coalesce((value - mean) / deviation, 0) - centre) ^ 2), cluster_id) = 1
), calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM quarterly_feature_snapshots)
)
SELECT now.snapshot_date, now.cluster_id, count(*) AS learner_count,
       count(*) / sum(count(*)) OVER (PARTITION BY now.snapshot_date) AS learner_share,
       count(*) FILTER (earlier.cluster_id IS NULL) AS newcomers,
       count(*) FILTER (earlier.cluster_id <> now.cluster_id) AS moved_in
FROM labelled now
JOIN calendar USING (snapshot_date)
LEFT JOIN labelled earlier ON earlier.user_id = now.user_id AND earlier.snapshot_date = previous_date
GROUP BY now.snapshot_date, now.cluster_id
