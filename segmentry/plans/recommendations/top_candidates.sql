-- Each learner's five best candidates.
-- uses: scored_candidates
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, course_id)::INT AS list_rank
FROM scored_candidates
JOIN (SELECT user_id, list_min(max(coalesce(score, -1), 5)) AS fifth_best FROM scored_candidates GROUP BY user_id)
    USING (user_id)
WHERE coalesce(score, -1) >= fifth_best
QUALIFY list_rank <= 5
