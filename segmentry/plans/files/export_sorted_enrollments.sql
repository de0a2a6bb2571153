SELECT row_number() OVER (ORDER BY user_id, transaction_date, course_id, amount) AS row_no,
       user_id, course_id, transaction_date, amount
FROM enrollments
