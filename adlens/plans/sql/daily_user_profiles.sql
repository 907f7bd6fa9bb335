-- Every user's tags from the whole log, labelled with the day.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT regexp_split_to_array(regexp_replace(value, '[ \t\r\n\f\x0B]+$', ''), '[ \t\r\n\f\x0B]') AS f, line_no
        FROM app_dict_lines WHERE regexp_replace(value, '[ \t\r\n\f\x0B]+$', '') <> '' OR value = '')
  WHERE len(f) >= 5
  GROUP BY f[5]
),
base AS (SELECT coalesce(list_filter([CASE WHEN regexp_matches(coalesce(imei, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imei END, CASE WHEN regexp_matches(coalesce(mac, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || mac END, CASE WHEN regexp_matches(coalesce(idfa, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfa END, CASE WHEN regexp_matches(coalesce(openudid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudid END, CASE WHEN regexp_matches(coalesce(androidid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androidid END, CASE WHEN regexp_matches(coalesce(imeimd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeimd5 END, CASE WHEN regexp_matches(coalesce(macmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macmd5 END, CASE WHEN regexp_matches(coalesce(idfamd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfamd5 END, CASE WHEN regexp_matches(coalesce(openudidmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidmd5 END, CASE WHEN regexp_matches(coalesce(androididmd5, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididmd5 END, CASE WHEN regexp_matches(coalesce(imeisha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'IM' || imeisha1 END, CASE WHEN regexp_matches(coalesce(macsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'MC' || macsha1 END, CASE WHEN regexp_matches(coalesce(idfasha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'ID' || idfasha1 END, CASE WHEN regexp_matches(coalesce(openudidsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'OD' || openudidsha1 END, CASE WHEN regexp_matches(coalesce(androididsha1, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN 'AD' || androididsha1 END], lambda x: x IS NOT NULL)[1], '其他') AS user_id, * FROM adlog),
answers AS (
  SELECT response_id, lon, lat, body,
    CASE WHEN json_valid(body) THEN body END AS j
  FROM geo_responses
),
status AS (
  SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN NULL
                 WHEN json_type(j, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'INTEGER') THEN TRY_CAST(json_extract(j, '$.status') AS INTEGER)
                 WHEN json_type(j, '$.status') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.status') AS INTEGER)
            END AS st
  FROM answers
),
areas0 AS (
  SELECT response_id, lon, lat,
    list_transform(list_filter(CAST(json_extract(j, '$.regeocode.addressComponent.businessAreas[*]') AS JSON[]),
        lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'),
      lambda x: json_extract_string(x, '$.name')) AS names
  FROM status
  WHERE st IS NOT NULL AND st <> 0 AND json_type(j, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
),
rpts0 AS (SELECT * FROM areas0 WHERE len(names) > 0),
rpts AS (
  SELECT *, least(greatest(floor((lon + 180.0) * 32768.0 / 360.0), 0), 32767)::BIGINT AS gx,
            least(greatest(floor((lat + 90.0) * 32768.0 / 180.0), 0), 32767)::BIGINT AS gy
  FROM rpts0
),
rcells AS (
  SELECT *, array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz',
      ((((list_sum([((gx >> i) & 1) << (2 * i) FOR i IN range(15)])) << 1 | (list_sum([((gy >> i) & 1) << (2 * i) FOR i IN range(15)]))) >> (25 - 5 * k)) & 31)::INTEGER + 1, 1) FOR k IN range(6)], '') AS cell
  FROM rpts
),
best AS (SELECT cell, arg_min(names, (lon, lat, response_id)) AS areas FROM rcells GROUP BY cell),
refreshed AS (
  SELECT cell, areas FROM geo_cache
  UNION ALL SELECT cell, areas FROM best WHERE cell NOT IN (SELECT cell FROM geo_cache)
),
pts0 AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CASE WHEN regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE WHEN regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '-Infinity' THEN '-inf'::DOUBLE WHEN regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN 'inf'::DOUBLE ELSE regexp_replace(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '')::DOUBLE END ELSE 0.0 END AS lon, CASE WHEN regexp_full_match(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN CASE WHEN regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%NaN' THEN 'NaN'::DOUBLE WHEN regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '-Infinity' THEN '-inf'::DOUBLE WHEN regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') LIKE '%Infinity' THEN 'inf'::DOUBLE ELSE regexp_replace(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '')::DOUBLE END ELSE 0.0 END AS lat_v
  FROM base
),
pts0b AS (SELECT * EXCLUDE (lat), lat_v AS lat FROM pts0 WHERE lon BETWEEN 73 AND 136 AND lat_v BETWEEN 3 AND 53),
pts AS (
  SELECT *, least(greatest(floor((lon + 180.0) * 32768.0 / 360.0), 0), 32767)::BIGINT AS gx,
            least(greatest(floor((lat + 90.0) * 32768.0 / 180.0), 0), 32767)::BIGINT AS gy
  FROM pts0b
),
cells AS (
  SELECT *, array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz',
      ((((list_sum([((gx >> i) & 1) << (2 * i) FOR i IN range(15)])) << 1 | (list_sum([((gy >> i) & 1) << (2 * i) FOR i IN range(15)]))) >> (25 - 5 * k)) & 31)::INTEGER + 1, 1) FOR k IN range(6)], '') AS cell
  FROM pts
),
area_cache AS (SELECT * FROM refreshed),
profile AS (
  SELECT user_id, tag, count(*)::BIGINT AS weight FROM ((SELECT user_id, printf('LC%02d', adspacetype) AS tag FROM base WHERE adspacetype > 0
  UNION ALL SELECT user_id, 'LN' || adspacetypename FROM base WHERE regexp_matches(coalesce(adspacetypename, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')) UNION ALL (SELECT user_id, 'CN' || adplatformproviderid AS tag FROM base WHERE adplatformproviderid IS NOT NULL) UNION ALL (SELECT b.user_id, 'APP' || CASE WHEN regexp_matches(coalesce(b.appname, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') THEN b.appname ELSE coalesce(d.appname, '其他') END AS tag
  FROM base b LEFT JOIN app_dict d ON b.appid = d.appid) UNION ALL (SELECT user_id, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag FROM base
  UNION ALL SELECT user_id, CASE WHEN networkmannername = 'Wifi' THEN 'D00020001' WHEN networkmannername = '4G' THEN 'D00020002'
    WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G' THEN 'D00020004' ELSE 'D00020005' END FROM base
  UNION ALL SELECT user_id, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'
    WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END FROM base) UNION ALL (SELECT user_id, 'K' || w AS tag FROM (SELECT user_id, unnest(string_split(keywords, '|')) AS w FROM base WHERE keywords IS NOT NULL)
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.value = w)) UNION ALL (SELECT user_id, 'ZP' || provincename AS tag FROM base WHERE regexp_matches(coalesce(provincename, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
  UNION ALL SELECT user_id, 'ZC' || cityname FROM base WHERE regexp_matches(coalesce(cityname, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')) UNION ALL (SELECT user_id, tag FROM (SELECT c.user_id, unnest(g.areas) AS tag FROM cells c JOIN area_cache g ON c.cell = g.cell)
  WHERE tag IS NOT NULL AND tag <> '')) GROUP BY user_id, tag
)
SELECT user_id, '2026-03-07' AS day, tag, weight FROM profile
