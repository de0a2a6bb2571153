SELECT period_start, course_category, count(*) AS enrollment_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start FROM enrollments)
JOIN courses USING (course_id)
WHERE course_category IS NOT NULL
GROUP BY period_start, course_category
