-- uses: ingest_course_files
WITH latest AS (
    SELECT course_id, course_category, course_type, course_level, course_rating,
           count(*) OVER (PARTITION BY course_id) AS versions_seen
    FROM ingest_course_files
    JOIN csv_uploads USING (upload_id)
    WHERE course_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY uploaded_at DESC, upload_id DESC, line_no DESC) = 1
)
SELECT n.* EXCLUDE (versions_seen), o.course_rating AS previous_rating, o.course_id IS NULL AS is_new, versions_seen
FROM latest n
LEFT JOIN courses o ON o.course_id = n.course_id
UNION ALL
SELECT course_id, course_category, course_type, course_level, course_rating, course_rating, false, 0
FROM courses ANTI JOIN latest USING (course_id)
