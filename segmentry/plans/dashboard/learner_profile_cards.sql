-- uses: learner_segments, learner_features
SELECT request_id, r.user_id, l.user_name, l.age, l.gender,
       CASE WHEN l.user_id IS NULL THEN 'N/A' ELSE email END AS email,
       cluster_id, segment_name, total_courses, total_spend, avg_rating, diversity_score
FROM (SELECT DISTINCT request_id, user_id FROM dashboard_requests WHERE page_name = 'explorer') r
JOIN learner_segments s ON s.user_id = r.user_id
LEFT JOIN learners l ON l.user_id = r.user_id
LEFT JOIN learner_features f ON f.user_id = r.user_id
