-- The latest impression at or before each click, of the same user and advertiser.
WITH events AS (SELECT (list_filter([CASE WHEN regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imei END, CASE WHEN regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || mac END, CASE WHEN regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfa END, CASE WHEN regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudid END, CASE WHEN regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androidid END, CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeimd5 END, CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macmd5 END, CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfamd5 END, CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidmd5 END, CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididmd5 END, CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeisha1 END, CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macsha1 END, CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfasha1 END, CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidsha1 END, CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididsha1 END], lambda x: x IS NOT NULL))[1] AS user_id, advertisersid, requestmode, sessionid, requestdate,
    try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS moment FROM adlog
  WHERE iseffective = 1 AND advertisersid <> 0 AND regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
clicks AS (SELECT *, row_number() OVER () AS click FROM events WHERE requestmode = 3 AND user_id IS NOT NULL AND moment IS NOT NULL),
views AS (SELECT user_id, advertisersid, moment AS seen, min(sessionid) AS session FROM events WHERE requestmode = 2 AND moment IS NOT NULL GROUP BY ALL)
SELECT c.sessionid AS click_session, c.user_id, c.advertisersid, c.requestdate AS clicked_at, v.session AS impression_session,
  CAST(epoch(c.moment) - epoch(v.seen) AS BIGINT) AS lag_seconds
FROM clicks c ASOF LEFT JOIN views v ON c.user_id = v.user_id AND c.advertisersid = v.advertisersid AND c.moment >= v.seen
