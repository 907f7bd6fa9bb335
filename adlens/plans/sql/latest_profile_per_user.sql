-- Each user's latest valid day with that day's rows merged.
WITH days AS (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(day, '[0-9]{8}') THEN try_strptime(day, '%Y%m%d')::DATE END AS d FROM profile_days),
latest AS (SELECT user_id, max(d) AS d FROM days WHERE d IS NOT NULL GROUP BY user_id),
elems AS (
  SELECT l.user_id, t.tag AS tag, sum(t.weight)::BIGINT AS weight
  FROM latest l JOIN (SELECT user_id, d, unnest(tags) AS t FROM days WHERE tags IS NOT NULL) x
    ON x.user_id = l.user_id AND x.d = l.d
  WHERE t IS NOT NULL GROUP BY l.user_id, t.tag
)
SELECT l.user_id, strftime(l.d, '%Y-%m-%d') AS day,
  coalesce((SELECT list({'tag': e.tag, 'weight': e.weight} ORDER BY e.tag) FROM elems e WHERE e.user_id = l.user_id),
           []::STRUCT(tag VARCHAR, weight BIGINT)[]) AS tags
FROM latest l
