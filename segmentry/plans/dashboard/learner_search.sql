SELECT search_id, user_id, user_name, email, cluster_id
FROM (FROM saved_searches WHERE search_text <> '' AND try(regexp_matches('', search_text)) IS NOT NULL)
JOIN learners ON try(regexp_matches(
    CASE search_by WHEN 'UserID' THEN user_id WHEN 'Name' THEN user_name WHEN 'Email' THEN email END, search_text, 'i'
))
JOIN learner_clusters USING (user_id)
