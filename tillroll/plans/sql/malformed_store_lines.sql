-- Raw store lines without exactly 29 fields (or 30 with an empty last one).
WITH l AS (SELECT pos, line, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text)
SELECT pos, CAST(len(f) AS INTEGER) AS pieces, line FROM l WHERE NOT (len(f) = 29 OR (len(f) = 30 AND f[30] = ''))
