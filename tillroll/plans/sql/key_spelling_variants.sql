-- Item and store keys written in two or more ways in the raw lines.
WITH l AS (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
k AS (SELECT 'item' AS field, nullif(f[3], '') AS text FROM l UNION ALL SELECT 'store', nullif(f[8], '') FROM l),
p AS (SELECT field, text, CASE WHEN regexp_full_match(text, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(text, ' ' || chr(9)) AS BIGINT) END AS key FROM k)
SELECT field, key, count(DISTINCT text) AS spellings, count(*) AS lines FROM p WHERE key IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT text) >= 2
