-- Funnel report per carrier name and id.
SELECT ispname, ispid,
  sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END)::BIGINT AS bids,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END)::BIGINT AS wins,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN coalesce(winprice, 0) ELSE 0 END)::DOUBLE / 1000 AS win_spend,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0
           THEN coalesce(adpayment, 0) ELSE 0 END)::DOUBLE / 1000 AS ad_payment
FROM adlog
GROUP BY ispname, ispid
