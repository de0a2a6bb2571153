-- uses: owned_courses
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, course_id) AS owners
    FROM owned_courses
    JOIN (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM learner_clusters) USING (user_id)
    JOIN courses USING (course_id)
)
SELECT a.cluster_id, a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_buyers,
       count(*) / a.cluster_size AS support, count(*) * a.cluster_size / (a.owners * b.owners) AS lift
FROM owned a
JOIN owned b ON a.user_id = b.user_id AND a.course_id < b.course_id AND a.course_category <> b.course_category
GROUP BY a.cluster_id, a.course_id, b.course_id, a.cluster_size, a.owners, b.owners
HAVING count(*) >= 3 AND count(*) * 1000 >= a.cluster_size
