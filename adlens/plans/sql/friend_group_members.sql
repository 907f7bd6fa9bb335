-- One row per person with the smallest id of its friend group.
WITH RECURSIVE und AS (SELECT src AS a, dst AS b FROM friendships UNION SELECT dst, src FROM friendships),
nodes AS (SELECT id FROM persons UNION SELECT a FROM und),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT und.b, reach.r FROM reach JOIN und ON und.a = reach.id
),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT c.component, p.id, p.name, p.age FROM persons p JOIN comps c ON p.id = c.id
