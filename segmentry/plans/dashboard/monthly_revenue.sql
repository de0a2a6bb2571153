-- uses: dated_enrollments
SELECT strftime(enrolled_on, '%Y-%m') AS year_month, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       count(*) AS enrollment_count
FROM dated_enrollments
GROUP BY year_month
