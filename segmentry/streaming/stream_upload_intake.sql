-- uses: upload_schema_check, accepted_lines
SELECT upload_id, u.file_name,
       CASE file_accepted WHEN true THEN 'loaded' WHEN false THEN 'rejected' ELSE 'ignored' END AS outcome,
       count(*) FILTER (is_well_formed) AS loaded_lines, count(*) FILTER (NOT is_well_formed) AS malformed_lines
FROM csv_uploads u
LEFT JOIN (SELECT DISTINCT upload_id, file_accepted FROM upload_schema_check) USING (upload_id)
LEFT JOIN accepted_lines USING (upload_id)
GROUP BY ALL
