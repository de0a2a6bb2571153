-- uses: recommend_all_learners
WITH earlier_log AS (
    FROM enrollments WHERE received_at < TIMESTAMP '2025-12-01'
), old_lists AS (
    WITH enrollments AS (FROM earlier_log)
    FROM ({{recommend_all_learners}})
)
SELECT user_id, course_id, o.list_rank AS old_rank, n.list_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped' ELSE 'moved' END AS change_kind
FROM old_lists o
FULL JOIN recommend_all_learners n USING (user_id, course_id)
WHERE old_rank IS DISTINCT FROM new_rank
