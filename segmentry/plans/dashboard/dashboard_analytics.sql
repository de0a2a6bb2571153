-- uses: segment_sizes, segment_spend, courses_by_category, courses_by_level, monthly_revenue
SELECT 'segment_learners' AS panel, segment_name AS item, learner_count::DOUBLE AS metric_value FROM segment_sizes
UNION ALL SELECT 'segment_avg_spend', * FROM segment_spend
UNION ALL SELECT 'category_courses', * FROM courses_by_category
UNION ALL SELECT 'level_courses', * FROM courses_by_level
UNION ALL SELECT 'monthly_revenue', year_month, revenue FROM monthly_revenue
