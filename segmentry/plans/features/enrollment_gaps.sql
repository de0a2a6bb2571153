-- uses: dated_enrollments
SELECT user_id, count(*) AS active_days, avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days,
       max(gap)::INT AS longest_gap_days, arg_max(gap, enrolled_on)::INT AS latest_gap_days
FROM (
    SELECT *, enrolled_on - lag(enrolled_on) OVER (PARTITION BY user_id ORDER BY enrolled_on) AS gap
    FROM (SELECT DISTINCT user_id, enrolled_on FROM dated_enrollments)
    WHERE user_id IS NOT NULL AND enrolled_on IS NOT NULL
)
GROUP BY user_id
HAVING count(*) > 1
