-- Every clustered learner with every course that they do not own. This brute force is for checking small data
-- only; the Spark jobs never form these pairs.
-- streamed
-- uses: owned_courses, peer_popularity, buyer_preferences
SELECT user_id, cluster_id, course_id, course_rating,
       coalesce(p.peer_popularity, 0) AS peer_popularity,
       coalesce(course_category = preferred_category, false)::INT AS category_match
FROM (FROM (FROM learner_clusters LEFT JOIN buyer_preferences USING (user_id)), courses)
ANTI JOIN owned_courses USING (user_id, course_id)
LEFT JOIN peer_popularity p USING (cluster_id, course_id)
