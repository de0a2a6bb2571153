-- The purchase log with its date text parsed strictly.
SELECT *,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND transaction_date >= '0001'
            THEN try_cast(transaction_date AS DATE) END AS enrolled_on
FROM enrollments
