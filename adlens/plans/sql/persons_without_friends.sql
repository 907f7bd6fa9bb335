-- Persons in no friendship link.
SELECT * FROM persons p WHERE NOT EXISTS (SELECT 1 FROM friendships f WHERE f.src = p.id OR f.dst = p.id)
