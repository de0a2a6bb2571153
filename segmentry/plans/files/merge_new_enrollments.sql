-- uses: ingest_enrollment_files, dated_enrollments
SELECT n.*, count(*) OVER purchase AS times_seen
FROM ingest_enrollment_files n
JOIN csv_uploads USING (upload_id)
WHERE NOT EXISTS (
    FROM dated_enrollments e
    WHERE e.user_id IS NOT DISTINCT FROM n.user_id AND e.course_id IS NOT DISTINCT FROM n.course_id
      AND e.enrolled_on IS NOT DISTINCT FROM n.enrolled_on AND e.amount IS NOT DISTINCT FROM n.amount
)
WINDOW purchase AS (PARTITION BY user_id, course_id, enrolled_on, amount)
QUALIFY row_number() OVER (purchase ORDER BY uploaded_at, upload_id, line_no) = 1
