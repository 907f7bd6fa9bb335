-- Persons older than 18 and younger than 30.
SELECT id, name, age FROM persons WHERE age > 18 AND age < 30
