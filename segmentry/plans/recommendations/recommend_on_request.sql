-- uses: scored_candidates
SELECT request_id, user_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC NULLS LAST, course_id)::INT AS list_rank,
       course_id, course_category, course_type, course_level, c.course_rating, peer_popularity, score
FROM (SELECT DISTINCT * FROM dashboard_requests WHERE page_name = 'recommendations')
JOIN scored_candidates USING (user_id)
JOIN courses c USING (course_id)
QUALIFY list_rank <= coalesce(top_n, 5)
