SELECT count(*) AS enrollment_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_revenue,
       avg(amount) AS avg_amount, count(DISTINCT user_id) AS active_learners, max(received_at) AS last_received_at
FROM enrollments
