-- Raw lines that ingest drops (under 85 fields) or whose numeric fields it turns into zero.
-- Full-width digits are the non-ASCII decimal digits that occur in the lines.
WITH s AS (SELECT line_no, string_split(value, ',') AS f FROM adlog_lines),
c AS (
  SELECT line_no, len(f)::INTEGER AS n_fields,
    CASE WHEN len(f) < 85 THEN []::VARCHAR[]
         ELSE list_filter([CASE WHEN NOT coalesce((regexp_full_match(f[2], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[2], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'advertisersid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[3], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[3], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'adorderid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[4], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[4], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'adcreativeid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[5], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[5], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'adplatformproviderid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[8], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[8], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'putinmodeltype' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[9], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[9], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'requestmode' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[10], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'adprice' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[11], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'adppprice' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[18], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[18], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'client' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[21], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[21], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'pw' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[22], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[22], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'ph' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[27], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[27], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'ispid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[29], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[29], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'networkmannerid' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[31], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[31], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'iseffective' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[32], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[32], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'isbilling' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[33], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[33], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'adspacetype' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[35], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[35], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'devicetype' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[36], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[36], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'processnode' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[37], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[37], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'apptype' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[39], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[39], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'paymode' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[40], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[40], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'isbid' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[41], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'bidprice' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[42], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'winprice' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[43], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[43], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'iswin' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[45], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'rate' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[46], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'cnywinprice' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[58], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[58], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'isqualityapp' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[59], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'bidfloor' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[60], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[60], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'aw' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[61], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[61], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'ah' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[74], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[74], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'iptype' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[75], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'initbidprice' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[76], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'adpayment' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[77], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'agentrate' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[78], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'lomarkrate' END,
      CASE WHEN NOT coalesce(regexp_full_match(f[79], '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*'), false) THEN 'adxrate' END,
      CASE WHEN NOT coalesce((regexp_full_match(f[85], '[+-]?\p{Nd}+') AND TRY_CAST(translate(f[85], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL), false) THEN 'mediatype' END], lambda x: x IS NOT NULL) END AS bad_columns
  FROM s
)
SELECT line_no, CASE WHEN n_fields < 85 THEN 'too_few_fields' ELSE 'bad_number' END AS reason, n_fields, bad_columns
FROM c WHERE n_fields < 85 OR len(bad_columns) > 0
