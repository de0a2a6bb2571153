WITH aged AS (
    SELECT age, CASE WHEN min(age) OVER () = max(age) OVER () THEN 5e-1 ELSE 0 END AS margin,
           min(age) OVER () - margin AS lo, max(age) OVER () + margin AS hi
    FROM learners
    WHERE age IS NOT NULL
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high,
       count(*) FILTER (least(floor((age - lo) * 20 / (hi - lo)), 19) = bin_no) AS learner_count
FROM (SELECT *, unnest(range(20)) AS bin_no FROM aged)
GROUP BY ALL
