-- Persons and age extremes per gender.
SELECT gender, count(*)::BIGINT AS n, min(age) AS min_age, max(age) AS max_age FROM persons GROUP BY gender
