-- uses: nearest_centre_assignment, owned_courses, peer_popularity, buyer_preferences
WITH candidates AS (
    SELECT user_id, cluster_id, course_id, course_rating, coalesce(p.peer_popularity, 0) AS popularity,
           coalesce(course_category = preferred_category, false)::INT AS category_match
    FROM (FROM nearest_centre_assignment, courses WHERE stored_cluster_id IS NULL)
    ANTI JOIN owned_courses USING (user_id, course_id)
    LEFT JOIN buyer_preferences USING (user_id)
    LEFT JOIN peer_popularity p USING (cluster_id, course_id)
), scored AS (
    SELECT *,
           (popularity - min(popularity) OVER own)
               / greatest(max(popularity) OVER own - min(popularity) OVER own, 1) AS popularity_norm,
           (course_rating - min(course_rating) OVER own)
               / coalesce(nullif(max(course_rating) OVER own - min(course_rating) OVER own, 0), 1) AS rating_norm,
           round_even((5e-1 * popularity_norm + 3e-1 * rating_norm + 2e-1 * category_match) * 10000, 0) / 10000 AS score
    FROM candidates
    WINDOW own AS (PARTITION BY user_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, course_id)::INT AS list_rank,
       cluster_id, course_id, popularity AS peer_popularity, score
FROM scored
QUALIFY list_rank <= 5
