-- Count, mean, sample standard deviation and extremes of age.
SELECT count(age)::BIGINT AS n, avg(age) AS mean, stddev_samp(age) AS stddev, min(age) AS min_age, max(age) AS max_age FROM persons
