-- Parse, status and usability of every stored geocoder answer.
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
)
SELECT response_id, (j IS NOT NULL AND json_type(j) = 'OBJECT') AS parsed, st::INTEGER AS status,
  coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT' AND st IS NOT NULL AND st <> 0 AND json_type(j, '$.regeocode') = 'OBJECT', false) AS usable
FROM status
