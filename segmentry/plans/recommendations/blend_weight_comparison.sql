-- uses: scored_candidates
WITH blended AS NOT MATERIALIZED (
    SELECT user_id, cluster_id, course_id, course_rating, category_match, blend,
           coalesce(round_even((p * popularity_norm + r * rating_norm + m * category_match) * 10000, 0), -1) AS points
    FROM scored_candidates,
         (VALUES ('hybrid', 5e-1, 3e-1, 2e-1), ('collaborative', 1, 0, 0), ('content', 0, 6e-1, 4e-1))
             AS weights (blend, p, r, m)
), lists AS (
    SELECT *
    FROM blended
    JOIN (SELECT user_id, blend, list_min(max(points, 5)) AS fifth_best FROM blended GROUP BY ALL)
        USING (user_id, blend)
    WHERE points >= fifth_best
    QUALIFY row_number() OVER (PARTITION BY user_id, blend ORDER BY points DESC, course_id) <= 5
)
SELECT blend, cluster_id, count(*) AS recommendation_count, count(DISTINCT course_id) AS distinct_courses,
       avg(course_rating) AS avg_rating, avg(category_match) AS match_share, avg(in_hybrid::INT) AS hybrid_overlap
FROM (SELECT *, bool_or(blend = 'hybrid') OVER (PARTITION BY user_id, course_id) AS in_hybrid FROM lists)
GROUP BY blend, cluster_id
