-- Distinct stop words as stored.
SELECT DISTINCT value AS word FROM stopword_lines
