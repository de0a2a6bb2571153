-- uses: dated_enrollments
SELECT year_month, count(*) AS enrollment_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(amount) FILTER (is_late), 0)::DECIMAL(28, 2) AS late_revenue
FROM (
    SELECT amount, strftime(enrolled_on, '%Y-%m') AS year_month, strftime(received_at, '%Y-%m') > year_month AS is_late
    FROM dated_enrollments
)
GROUP BY year_month
