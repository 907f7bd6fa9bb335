-- Users carrying each tag at a positive weight, and its total weight.
WITH elems AS (
  SELECT user_id, day, t.tag AS tag, t.weight AS weight
  FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_days WHERE tags IS NOT NULL) WHERE t IS NOT NULL
)
SELECT tag, count(DISTINCT CASE WHEN weight > 0 THEN user_id END)::BIGINT AS n_users, sum(weight)::BIGINT AS total_weight
FROM elems GROUP BY tag
