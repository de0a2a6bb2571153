-- uses: ingest_learner_files
WITH latest AS (
    SELECT user_id, user_name, age, gender, email, upload_id AS source_upload_id
    FROM ingest_learner_files
    JOIN csv_uploads USING (upload_id)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1
)
SELECT n.*,
       CASE WHEN o.user_id IS NULL THEN 'inserted'
            WHEN (o.user_name, o.age, o.gender, o.email) IS DISTINCT FROM (n.user_name, n.age, n.gender, n.email)
                THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM latest n
LEFT JOIN learners o ON o.user_id = n.user_id
UNION ALL
SELECT user_id, user_name, age, gender, email, NULL, 'unchanged'
FROM learners ANTI JOIN latest USING (user_id)
