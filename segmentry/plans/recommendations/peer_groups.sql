-- uses: peer_popularity, owned_courses
SELECT user_id, cluster_id,
       count(*) OVER peers AS peer_count,
       coalesce(sum(own_rows) OVER peers, 0)::BIGINT AS peer_enrollments,
       peer_courses, new_peer_courses
FROM (
    SELECT l.user_id, l.cluster_id,
           count(p.course_id) FILTER (o.user_id IS NULL OR buyer_count > 1) AS peer_courses,
           count(p.course_id) FILTER (o.user_id IS NULL) AS new_peer_courses
    FROM learner_clusters l
    LEFT JOIN peer_popularity p ON p.cluster_id = l.cluster_id
    LEFT JOIN owned_courses o ON o.user_id = l.user_id AND o.course_id = p.course_id
    GROUP BY l.user_id, l.cluster_id
)
LEFT JOIN (SELECT user_id, count(*) AS own_rows FROM enrollments GROUP BY user_id) USING (user_id)
WINDOW peers AS (PARTITION BY cluster_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
