-- The non-empty data lines of the accepted uploads, with their file's header.
-- uses: upload_lines, upload_schema_check
SELECT l.*, h.fields AS header, coalesce(len(l.fields) = len(h.fields), false) AS is_well_formed
FROM upload_lines l
JOIN upload_lines h ON h.upload_id = l.upload_id AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> '' AND l.upload_id IN (SELECT upload_id FROM upload_schema_check WHERE file_accepted)
