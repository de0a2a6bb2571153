-- uses: scaled_values
SELECT *
FROM (SELECT user_id, 'z_' || feature_name AS name, z FROM scaled_values)
PIVOT (any_value(z) FOR name IN (
    'z_age', 'z_total_courses', 'z_total_categories', 'z_avg_spend', 'z_total_spend', 'z_avg_rating',
    'z_diversity_score', 'z_depth_index', 'z_cadence_days', 'z_gender', 'z_preferred_category', 'z_preferred_level'
))
