-- App dictionary lines as an appid-to-name table (the last line of an appid wins).
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT regexp_split_to_array(value, '[ \t\r\n\f\x0B]') AS f, line_no FROM app_dict_lines)
WHERE len(f) >= 5
GROUP BY f[5]
