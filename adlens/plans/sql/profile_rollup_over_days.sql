-- Tag weights per user summed over 2026-02-26 .. 2026-03-02.
WITH days AS (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(day, '[0-9]{8}') THEN try_strptime(day, '%Y%m%d')::DATE END AS d FROM profile_days),
elems AS (SELECT user_id, d, unnest(tags) AS t FROM days WHERE d BETWEEN DATE '2026-02-26' AND DATE '2026-03-02' AND tags IS NOT NULL)
SELECT user_id, t.tag AS tag, sum(t.weight)::BIGINT AS weight, count(DISTINCT d)::INTEGER AS n_days
FROM elems WHERE t IS NOT NULL GROUP BY user_id, t.tag
