-- uses: accepted_lines
SELECT upload_id, line_no,
       fields[list_position(header, 'CourseID')] AS course_id,
       fields[list_position(header, 'CourseCategory')] AS course_category,
       fields[list_position(header, 'CourseType')] AS course_type,
       fields[list_position(header, 'CourseLevel')] AS course_level,
       try_cast(regexp_extract(fields[list_position(header, 'CourseRating')], '^[0-9](\.[0-9]+)?$') AS DOUBLE)
           AS course_rating
FROM accepted_lines
WHERE file_name = 'courses.csv' AND is_well_formed
