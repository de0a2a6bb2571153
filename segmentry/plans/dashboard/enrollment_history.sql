-- uses: enriched_enrollments
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY enrolled_on DESC NULLS LAST, course_id, amount)::INT
           AS row_no,
       user_id, enrolled_on, course_id, course_category, course_level, course_type, amount
FROM (SELECT DISTINCT request_id, user_id FROM dashboard_requests WHERE page_name = 'explorer')
JOIN learner_clusters USING (user_id)
JOIN enriched_enrollments USING (user_id)
