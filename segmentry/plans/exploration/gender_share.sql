SELECT gender, count(*) AS learner_count, 100 * count(*) / sum(count(*)) OVER () AS percent_share
FROM learners
WHERE gender IS NOT NULL
GROUP BY gender
