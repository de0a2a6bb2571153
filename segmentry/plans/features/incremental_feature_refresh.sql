-- uses: learner_features
SELECT f.* EXCLUDE (user_name, age, gender), last_batch
FROM learner_features f
LEFT JOIN (
    SELECT user_id, strftime(max(received_at), '%Y-%m') AS last_batch
    FROM enrollments
    WHERE received_at >= TIMESTAMP '2025-10-01'
    GROUP BY user_id
) USING (user_id)
