-- The first 20 persons by id.
SELECT * FROM persons ORDER BY id LIMIT 20
