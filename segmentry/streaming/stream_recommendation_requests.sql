-- uses: recommend_on_request
SELECT request_id, user_id,
       CASE WHEN cluster_id IS NULL THEN 'unknown_user' WHEN course_ids IS NULL THEN 'empty' ELSE 'served' END
           AS outcome,
       coalesce(course_ids, []) AS course_ids, coalesce(scores, []) AS scores
FROM (SELECT DISTINCT request_id, user_id FROM dashboard_requests WHERE page_name = 'recommendations')
LEFT JOIN learner_clusters USING (user_id)
LEFT JOIN (
    SELECT request_id, list(course_id ORDER BY list_rank) AS course_ids, list(score ORDER BY list_rank) AS scores
    FROM recommend_on_request
    GROUP BY request_id
) USING (request_id)
