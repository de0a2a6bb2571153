-- uses: table_shapes, null_counts, age_summary, gender_share
SELECT 'rows' AS topic, table_name AS item, row_count::DOUBLE AS metric_value FROM table_shapes
UNION ALL SELECT 'columns', table_name, column_count FROM table_shapes
UNION ALL SELECT 'nulls', table_name || '.' || column_name, null_count FROM null_counts WHERE table_name <> 'courses'
UNION ALL SELECT 'age', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
                 unnest([value_count, mean_value, std_value, min_value, p25, p50, p75, max_value]) FROM age_summary
UNION ALL SELECT 'gender', gender, learner_count FROM gender_share
UNION ALL SELECT 'revenue', 'total', coalesce(sum(amount), 0) FROM enrollments
UNION ALL SELECT 'revenue', 'mean', avg(amount) FROM enrollments
