SELECT count(age) AS value_count, avg(age) AS mean_value, stddev_samp(age) AS std_value, min(age)::DOUBLE AS min_value,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,
       max(age)::DOUBLE AS max_value
FROM learners
