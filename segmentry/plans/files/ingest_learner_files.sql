-- uses: accepted_lines
SELECT upload_id, line_no,
       fields[list_position(header, 'UserID')] AS user_id,
       fields[list_position(header, 'UserName')] AS user_name,
       try_cast(regexp_extract(fields[list_position(header, 'Age')], '^[0-9]{1,3}$') AS INT) AS age,
       fields[list_position(header, 'Gender')] AS gender,
       fields[list_position(header, 'Email')] AS email
FROM accepted_lines
WHERE file_name = 'users.csv' AND is_well_formed
