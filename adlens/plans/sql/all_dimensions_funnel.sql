-- All seven dimension reports stacked: dimension, key1, key2 and the nine metrics.
SELECT 'region' AS dimension, provincename AS key1, cityname AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
-- Funnel report per province and city.
SELECT provincename, cityname,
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
GROUP BY provincename, cityname
)
UNION ALL
SELECT 'app' AS dimension, app_name AS key1, NULL::VARCHAR AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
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
)
UNION ALL
SELECT 'carrier' AS dimension, ispname AS key1, ispid::VARCHAR AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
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
)
UNION ALL
SELECT 'network' AS dimension, networkmannername AS key1, networkmannerid::VARCHAR AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
-- Funnel report per network name and id.
SELECT networkmannername, networkmannerid,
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
GROUP BY networkmannername, networkmannerid
)
UNION ALL
SELECT 'media_type' AS dimension, mediatype::VARCHAR AS key1, media_label AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
-- Funnel report per media type code and its label.
SELECT mediatype,
  CASE mediatype WHEN 1 THEN '长尾媒体' WHEN 2 THEN '视频媒体' WHEN 3 THEN '独立媒体' ELSE '其他' END AS media_label,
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
GROUP BY ALL
)
UNION ALL
SELECT 'client' AS dimension, client::VARCHAR AS key1, client_label AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
-- Funnel report per client operating system code and its label.
SELECT client,
  CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE 'other' END AS client_label,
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
GROUP BY ALL
)
UNION ALL
SELECT 'device_type' AS dimension, devicetype::VARCHAR AS key1, device_label AS key2, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment FROM (
-- Funnel report per device type code and its label.
SELECT devicetype,
  CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE 'other' END AS device_label,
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
GROUP BY ALL
)
