-- Selected, computed and renamed person columns.
SELECT id, name, age + 1 AS age_plus_one, gender AS gd, name AS "add" FROM persons
