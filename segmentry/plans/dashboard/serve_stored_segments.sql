WITH earlier_log AS (
    FROM enrollments WHERE received_at < TIMESTAMP '2025-12-01'
), published AS (
    WITH enrollments AS (FROM earlier_log)
    FROM ({{export_segment_table}})
), cards AS (
    SELECT p.*, email, (SELECT count(*) FROM enrollments e WHERE e.user_id = p.user_id) AS history_rows
    FROM published p
    LEFT JOIN learners USING (user_id)
), found AS (
    WITH learners AS (SELECT user_id, user_name, email FROM cards)
    FROM ({{learner_search}})
), lookups AS (
    SELECT 'search' AS lookup_kind, search_id AS lookup_id, user_id FROM found
    UNION
    SELECT 'request', request_id, user_id FROM dashboard_requests WHERE page_name = 'explorer'
)
SELECT lookup_kind, lookup_id, user_id, user_name, age, gender, email, segment_name,
       total_courses, total_spend, avg_rating, diversity_score, history_rows
FROM lookups
JOIN cards USING (user_id)
