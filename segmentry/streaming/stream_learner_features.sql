-- uses: learner_features, buyer_activity
SELECT f.* EXCLUDE (user_name, age, gender), enrollment_count AS rows_seen
FROM learner_features f
JOIN buyer_activity USING (user_id)
