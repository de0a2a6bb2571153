-- uses: dated_enrollments, learner_segments
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year_month), 0)::DOUBLE AS revenue_share
FROM (
    SELECT coalesce(segment_name, 'Unassigned') AS segment_name, strftime(enrolled_on, '%Y-%m') AS year_month,
           count(*) AS enrollment_count, count(DISTINCT user_id) AS buyer_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM dated_enrollments
    LEFT JOIN (FROM learner_segments SEMI JOIN learners USING (user_id)) USING (user_id)
    WHERE enrolled_on IS NOT NULL
    GROUP BY ALL
)
