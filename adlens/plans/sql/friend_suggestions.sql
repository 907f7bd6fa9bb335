-- The ten people without a link to a person with whom they share the most friends.
WITH linked AS (SELECT src AS a, dst AS b FROM friendships WHERE src <> dst UNION SELECT dst, src FROM friendships WHERE src <> dst),
shared AS (SELECT x.b AS id, y.b AS suggested_id, count(*) AS common_friends
  FROM linked x JOIN linked y ON x.a = y.a AND x.b <> y.b GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY common_friends DESC, suggested_id) AS rank FROM shared
  WHERE (id, suggested_id) NOT IN (SELECT (a, b) FROM linked)
    AND id IN (SELECT id FROM persons) AND suggested_id IN (SELECT id FROM persons))
SELECT id, suggested_id, common_friends, rank FROM ranked WHERE rank <= 10
