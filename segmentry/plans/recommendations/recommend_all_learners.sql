-- uses: top_candidates
SELECT user_id, list_rank, course_id, course_category, course_type, course_level, c.course_rating,
       peer_popularity, score
FROM top_candidates
JOIN courses c USING (course_id)
