-- Persons with their position by age (nulls first), then id.
SELECT *, row_number() OVER (ORDER BY age ASC NULLS FIRST, id ASC)::BIGINT AS position FROM persons
