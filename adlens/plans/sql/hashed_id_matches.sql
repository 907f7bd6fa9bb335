-- Hashed device IDs, with the plain ID of the log behind each.
WITH hashed AS (
SELECT 'imei' AS id_type, 'md5' AS algorithm, imeimd5 AS value FROM adlog
  UNION ALL SELECT 'imei' AS id_type, 'sha1' AS algorithm, imeisha1 AS value FROM adlog
  UNION ALL SELECT 'mac' AS id_type, 'md5' AS algorithm, macmd5 AS value FROM adlog
  UNION ALL SELECT 'mac' AS id_type, 'sha1' AS algorithm, macsha1 AS value FROM adlog
  UNION ALL SELECT 'idfa' AS id_type, 'md5' AS algorithm, idfamd5 AS value FROM adlog
  UNION ALL SELECT 'idfa' AS id_type, 'sha1' AS algorithm, idfasha1 AS value FROM adlog
  UNION ALL SELECT 'openudid' AS id_type, 'md5' AS algorithm, openudidmd5 AS value FROM adlog
  UNION ALL SELECT 'openudid' AS id_type, 'sha1' AS algorithm, openudidsha1 AS value FROM adlog
  UNION ALL SELECT 'androidid' AS id_type, 'md5' AS algorithm, androididmd5 AS value FROM adlog
  UNION ALL SELECT 'androidid' AS id_type, 'sha1' AS algorithm, androididsha1 AS value FROM adlog),
plain AS (
SELECT 'imei' AS id_type, imei AS plain FROM adlog
  UNION SELECT 'mac' AS id_type, mac AS plain FROM adlog
  UNION SELECT 'idfa' AS id_type, idfa AS plain FROM adlog
  UNION SELECT 'openudid' AS id_type, openudid AS plain FROM adlog
  UNION SELECT 'androidid' AS id_type, androidid AS plain FROM adlog),
counted AS (SELECT id_type, algorithm, lower(value) AS hashed, count(*) AS n_rows FROM hashed WHERE regexp_matches(value, '[^\s\x{3000}]') GROUP BY ALL),
known AS (SELECT id_type, plain, 'md5' AS algorithm, md5(plain) AS hashed FROM plain WHERE regexp_matches(plain, '[^\s\x{3000}]')
  UNION ALL SELECT id_type, plain, 'sha1', sha1(plain) FROM plain WHERE regexp_matches(plain, '[^\s\x{3000}]'))
SELECT id_type, algorithm, hashed, n_rows, plain FROM counted LEFT JOIN known USING (id_type, algorithm, hashed)
