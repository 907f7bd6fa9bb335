-- Funnel report per resolved app name.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT regexp_split_to_array(value, '[ \t\r\n\f\x0B]') AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
named AS (
  SELECT l.*, CASE WHEN regexp_matches(coalesce(l.appname, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN l.appname
                   ELSE coalesce(d.appname, 'unknow') END AS app_name
  FROM adlog l LEFT JOIN app_dict d ON l.appid = d.appid
)
SELECT app_name,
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
FROM named
GROUP BY app_name
