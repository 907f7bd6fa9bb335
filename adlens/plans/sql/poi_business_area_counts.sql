-- POIs per business area over all usable answers.
WITH answers AS (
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
pois AS (
  SELECT response_id, unnest(CAST(json_extract(j, '$.regeocode.pois[*]') AS JSON[])) AS p
  FROM status WHERE st IS NOT NULL AND st <> 0 AND json_type(j, '$.regeocode.pois') = 'ARRAY'
),
obj AS (SELECT * FROM pois WHERE json_type(p) = 'OBJECT')
SELECT businessarea, count(*)::BIGINT AS n FROM (
  SELECT unnest(string_split(json_extract_string(p, '$.businessarea'), ',')) AS businessarea
  FROM obj WHERE json_type(p, '$.businessarea') = 'VARCHAR'
) WHERE businessarea <> '' GROUP BY businessarea
