-- uses: dated_enrollments
SELECT row_number() OVER (ORDER BY enrolled_on DESC NULLS LAST, user_id, course_id, amount)::INT AS row_no,
       user_id, course_id, enrolled_on, amount
FROM dated_enrollments
QUALIFY row_no <= 10
