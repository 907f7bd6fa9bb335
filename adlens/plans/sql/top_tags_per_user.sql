-- Each user's five heaviest tags over all stored days.
WITH elems AS (
  SELECT user_id, day, t.tag AS tag, t.weight AS weight
  FROM (SELECT user_id, day, unnest(tags) AS t FROM profile_days WHERE tags IS NOT NULL) WHERE t IS NOT NULL
),
sums AS (SELECT user_id, tag, sum(weight) AS weight FROM elems GROUP BY user_id, tag HAVING sum(weight) > 0)
SELECT user_id, rank::INTEGER AS rank, tag, weight::BIGINT AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag ASC) AS rank FROM sums
) WHERE rank <= 5
