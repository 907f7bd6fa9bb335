-- Bids, wins, win rate and spend per ad platform provider.
SELECT adplatformproviderid, bids, wins,
  CASE WHEN bids > 0 THEN wins::DOUBLE / bids END AS win_rate, win_spend
FROM (
  SELECT adplatformproviderid,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END)::BIGINT AS wins,
    sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
             THEN coalesce(winprice, 0) ELSE 0 END)::DOUBLE / 1000 AS win_spend
  FROM adlog GROUP BY adplatformproviderid
)
