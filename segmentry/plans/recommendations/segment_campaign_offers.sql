-- uses: learner_segments, owned_courses, scored_candidates, top_candidates
-- uses: cross_category_bundles, category_bridge_recommendations
WITH offers AS (
    SELECT s.user_id, 'bundle' AS offer_kind, [course_a, course_b] AS course_ids
    FROM learner_segments s
    JOIN cross_category_bundles USING (cluster_id)
    ANTI JOIN owned_courses a ON a.user_id = s.user_id AND a.course_id = course_a
    ANTI JOIN owned_courses b ON b.user_id = s.user_id AND b.course_id = course_b
    WHERE segment_name = 'Explorers (Multi-Category Learners)'
    QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY shared_buyers DESC, course_a, course_b) = 1
    UNION ALL
    SELECT user_id, 'certification', [course_id]
    FROM scored_candidates
    JOIN learner_segments USING (user_id)
    JOIN courses USING (course_id)
    WHERE segment_name = 'Premium / Career-Focused Learners' AND course_type = 'Certification'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, course_id) = 1
    UNION ALL
    SELECT user_id, 'bridge', [course_id] FROM category_bridge_recommendations
    UNION ALL
    SELECT user_id, 'general', [course_id] FROM top_candidates WHERE list_rank = 1
)
SELECT user_id, email, segment_name, coalesce(offer_kind, 'none') AS offer_kind, coalesce(course_ids, []) AS course_ids
FROM learners
JOIN learner_segments USING (user_id)
LEFT JOIN offers o USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY o.offer_kind = 'general') = 1
