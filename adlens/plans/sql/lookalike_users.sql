-- Cosine between each user's tag weights and the mean of the scaled weights of the seed tag's users.
WITH elements AS (SELECT user_id, unnest(tags) AS t FROM profile_days),
weights AS (SELECT user_id, t.tag AS tag, CAST(sum(t.weight) AS DOUBLE) AS w FROM elements
  WHERE t.tag IS NOT NULL AND t.weight IS NOT NULL GROUP BY ALL),
seeds AS (SELECT user_id FROM weights WHERE tag = 'LN激励视频' AND w > 0),
others AS (SELECT * FROM weights WHERE tag <> 'LN激励视频'),
lengths AS (SELECT user_id, sqrt(sum(w * w)) AS len FROM others GROUP BY user_id HAVING sum(w * w) > 0),
profile AS (SELECT tag, sum(w / len) / (SELECT count(*) FROM seeds SEMI JOIN lengths USING (user_id)) AS m
  FROM others JOIN lengths USING (user_id) SEMI JOIN seeds USING (user_id) GROUP BY tag)
SELECT user_id, sum(w * coalesce(m, 0)) / any_value(len) / (SELECT sqrt(sum(m * m)) FROM profile) AS score
FROM others JOIN lengths USING (user_id) LEFT JOIN profile USING (tag) ANTI JOIN seeds USING (user_id)
WHERE (SELECT count(*) FROM profile) > 0 GROUP BY user_id
