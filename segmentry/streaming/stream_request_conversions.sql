SELECT request_id, user_id, count(*) AS enrollment_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       min(received_at) AS first_received_at
FROM (SELECT DISTINCT request_id, user_id, requested_at FROM dashboard_requests WHERE page_name = 'recommendations')
JOIN enrollments USING (user_id)
WHERE received_at >= requested_at AND received_at < requested_at + INTERVAL 168 HOUR
GROUP BY request_id, user_id
