WITH rated AS (
    SELECT course_type, course_rating,
           CASE WHEN min(course_rating) OVER () = max(course_rating) OVER () THEN 5e-1 ELSE 0 END AS margin,
           min(course_rating) OVER () - margin AS lo, max(course_rating) OVER () + margin AS hi
    FROM courses
    WHERE course_type IS NOT NULL AND course_rating IS NOT NULL
)
SELECT course_type, bin_no::INT AS bin_no,
       lo + bin_no * (hi - lo) / 15 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 15 AS bin_high,
       count(*) FILTER (least(floor((course_rating - lo) * 15 / (hi - lo)), 14) = bin_no) AS course_count
FROM (SELECT *, unnest(range(15)) AS bin_no FROM rated)
GROUP BY ALL
