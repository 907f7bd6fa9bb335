-- Member IDs and log rows per identity component.
WITH RECURSIVE rows_ids AS (SELECT list_filter([CASE WHEN regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imei END, CASE WHEN regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || mac END, CASE WHEN regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfa END, CASE WHEN regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudid END, CASE WHEN regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androidid END, CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeimd5 END, CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macmd5 END, CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfamd5 END, CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidmd5 END, CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididmd5 END, CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeisha1 END, CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macsha1 END, CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfasha1 END, CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidsha1 END, CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididsha1 END], lambda x: x IS NOT NULL) AS ids FROM adlog),
edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM rows_ids WHERE len(ids) > 0),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
nodes AS (SELECT DISTINCT dst AS id FROM edges),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT und.b, reach.r FROM reach JOIN und ON und.a = reach.id
),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
firsts AS (SELECT ids[1] AS first_id FROM rows_ids WHERE len(ids) > 0)
SELECT c.component, c.n_ids, coalesce(r.n_rows, 0)::BIGINT AS n_rows
FROM (SELECT component, count(*)::BIGINT AS n_ids FROM comps GROUP BY component) c
LEFT JOIN (SELECT component, count(*)::BIGINT AS n_rows FROM firsts JOIN comps ON firsts.first_id = comps.id GROUP BY component) r
  USING (component)
