-- The hundred most frequent keyword items.
SELECT word, n, rank::INTEGER AS rank FROM (
  SELECT word, count(*)::BIGINT AS n, row_number() OVER (ORDER BY count(*) DESC, word ASC) AS rank
  FROM (SELECT unnest(string_split(keywords, '|')) AS word FROM adlog WHERE keywords IS NOT NULL)
  WHERE word <> '' GROUP BY word
) WHERE rank <= 100
