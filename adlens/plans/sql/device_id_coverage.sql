-- Fill rate and distinct values of each device ID column.
SELECT 'imei' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN imei END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'mac' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN mac END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'idfa' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN idfa END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'openudid' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN openudid END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'androidid' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN androidid END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'imeimd5' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN imeimd5 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'macmd5' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN macmd5 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'idfamd5' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN idfamd5 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'openudidmd5' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN openudidmd5 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'androididmd5' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN androididmd5 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'imeisha1' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN imeisha1 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'macsha1' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN macsha1 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'idfasha1' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN idfasha1 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'openudidsha1' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN openudidsha1 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
UNION ALL SELECT 'androididsha1' AS id_column, count(*) FILTER (WHERE regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::BIGINT AS filled_rows,
  count(DISTINCT CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN androididsha1 END)::BIGINT AS distinct_values,
  count(*) FILTER (WHERE regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'))::DOUBLE / count(*) AS share FROM adlog
