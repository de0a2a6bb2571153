-- uses: all_candidates
SELECT user_id, coalesce(candidates, 0) AS candidate_count, coalesce(matching, 0) AS matching_count,
       min_popularity, max_popularity, min_rating, max_rating
FROM learner_clusters
LEFT JOIN (
    SELECT user_id, count(*) AS candidates, sum(category_match)::BIGINT AS matching,
           min(peer_popularity) AS min_popularity, max(peer_popularity) AS max_popularity,
           min(course_rating) AS min_rating, max(course_rating) AS max_rating
    FROM all_candidates
    GROUP BY user_id
) USING (user_id)
