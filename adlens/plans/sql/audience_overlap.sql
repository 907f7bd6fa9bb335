-- Users that two tags have in common, and their share of the users of either.
WITH elements AS (SELECT user_id, unnest(tags) AS t FROM profile_days),
users AS (SELECT DISTINCT user_id, t.tag AS tag FROM elements WHERE user_id IS NOT NULL AND t.tag IS NOT NULL AND t.weight > 0),
sizes AS (SELECT tag, count(*) AS n FROM users GROUP BY tag),
shared AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_users
  FROM users a JOIN users b ON a.user_id = b.user_id AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, shared_users, shared_users / (x.n + y.n - shared_users) AS overlap
FROM shared JOIN sizes x ON x.tag = tag_a JOIN sizes y ON y.tag = tag_b
