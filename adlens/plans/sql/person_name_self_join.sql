-- Every ordered pair of persons with the same name.
SELECT a.name, a.id, a.age, a.gender, b.id AS other_id, b.age AS other_age, b.gender AS other_gender
FROM persons a JOIN persons b ON a.name = b.name
