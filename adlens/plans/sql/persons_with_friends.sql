-- Persons in at least one friendship link.
SELECT * FROM persons p WHERE EXISTS (SELECT 1 FROM friendships f WHERE f.src = p.id OR f.dst = p.id)
