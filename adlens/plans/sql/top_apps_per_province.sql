-- Top three appids by impressions per province.
SELECT provincename, rank::INTEGER AS rank, appid, impressions FROM (
  SELECT provincename, appid, impressions,
    row_number() OVER (PARTITION BY provincename ORDER BY impressions DESC, appid ASC) AS rank
  FROM (
    SELECT provincename, appid, sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions
    FROM adlog
    WHERE regexp_matches(coalesce(provincename, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]') AND regexp_matches(coalesce(appid, ''), '[^ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
    GROUP BY ALL
  ) WHERE impressions > 0
) WHERE rank <= 3
