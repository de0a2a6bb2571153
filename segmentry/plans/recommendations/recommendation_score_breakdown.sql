-- uses: top_candidates
SELECT user_id, list_rank, course_id, popularity_norm, rating_norm, category_match, score
FROM top_candidates
