-- Impressions and distinct users per ad order.
WITH seen AS (SELECT adorderid, (list_filter([CASE WHEN regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imei END, CASE WHEN regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || mac END, CASE WHEN regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfa END, CASE WHEN regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudid END, CASE WHEN regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androidid END, CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeimd5 END, CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macmd5 END, CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfamd5 END, CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidmd5 END, CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididmd5 END, CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeisha1 END, CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macsha1 END, CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfasha1 END, CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidsha1 END, CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididsha1 END], lambda x: x IS NOT NULL))[1] AS user_id FROM adlog WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0)
SELECT adorderid, count(*) AS impressions, count(DISTINCT user_id) AS reach,
  CASE WHEN count(user_id) > 0 THEN count(user_id) / count(DISTINCT user_id) END AS frequency
FROM seen GROUP BY adorderid
