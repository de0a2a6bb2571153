-- Every candidate with its three signals and its score.
-- streamed
-- uses: all_candidates, candidate_bounds
SELECT c.*,
       (peer_popularity - min_popularity) / greatest(max_popularity - min_popularity, 1) AS popularity_norm,
       (course_rating - min_rating) / coalesce(nullif(max_rating - min_rating, 0), 1) AS rating_norm,
       round_even((5e-1 * popularity_norm + 3e-1 * rating_norm + 2e-1 * category_match) * 10000, 0) / 10000 AS score
FROM all_candidates c
JOIN candidate_bounds USING (user_id)
