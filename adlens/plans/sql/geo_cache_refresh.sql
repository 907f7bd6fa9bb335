-- The area cache plus areas from geocoder answers for uncached cells.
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
areas0 AS (
  SELECT response_id, lon, lat,
    list_transform(list_filter(CAST(json_extract(j, '$.regeocode.addressComponent.businessAreas[*]') AS JSON[]),
        lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'),
      lambda x: json_extract_string(x, '$.name')) AS names
  FROM status
  WHERE st IS NOT NULL AND st <> 0 AND json_type(j, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
),
pts0 AS (SELECT * FROM areas0 WHERE len(names) > 0),
pts AS (
  SELECT *, least(greatest(floor((lon + 180.0) * 32768.0 / 360.0), 0), 32767)::BIGINT AS gx,
            least(greatest(floor((lat + 90.0) * 32768.0 / 180.0), 0), 32767)::BIGINT AS gy
  FROM pts0
),
cells AS (
  SELECT *, array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz',
      ((((list_sum([((gx >> i) & 1) << (2 * i) FOR i IN range(15)])) << 1 | (list_sum([((gy >> i) & 1) << (2 * i) FOR i IN range(15)]))) >> (25 - 5 * k)) & 31)::INTEGER + 1, 1) FOR k IN range(6)], '') AS cell
  FROM pts
),
best AS (SELECT cell, arg_min(names, (lon, lat, response_id)) AS areas FROM cells GROUP BY cell),
refreshed AS (
  SELECT cell, areas FROM geo_cache
  UNION ALL SELECT cell, areas FROM best WHERE cell NOT IN (SELECT cell FROM geo_cache)
)
SELECT cell, areas FROM refreshed
