-- uses: learner_segments, buyer_preferences, enriched_enrollments, peer_popularity
WITH tried AS (
    SELECT DISTINCT user_id, course_category AS bridge_category
    FROM enriched_enrollments SEMI JOIN learners USING (user_id)
    WHERE course_category IS NOT NULL
), shared AS (
    SELECT a.bridge_category AS preferred_category, b.bridge_category, count(*) AS shared_buyers
    FROM tried a JOIN tried b USING (user_id)
    GROUP BY ALL
), bridges AS (
    SELECT user_id, cluster_id, preferred_category, bridge_category, shared_buyers
    FROM learner_segments
    SEMI JOIN learners USING (user_id)
    JOIN buyer_preferences USING (user_id)
    JOIN shared USING (preferred_category)
    ANTI JOIN tried USING (user_id, bridge_category)
    WHERE segment_name = 'Deep Specialists'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY shared_buyers DESC, bridge_category) = 1
)
SELECT user_id, preferred_category, bridge_category, shared_buyers, course_id
FROM bridges
JOIN courses ON course_category = bridge_category
LEFT JOIN peer_popularity p USING (cluster_id, course_id)
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY coalesce(p.peer_popularity, 0) DESC, course_rating DESC NULLS LAST, course_id) = 1
