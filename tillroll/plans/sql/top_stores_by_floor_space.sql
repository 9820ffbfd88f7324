-- Selling stores from raw lines by floor space, then net paid, then key as text.
WITH l AS (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
t AS (SELECT nullif(f[1], '') AS d, nullif(f[8], '') AS k, nullif(f[21], '') AS v FROM l),
p AS (SELECT CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS d, CASE WHEN regexp_full_match(k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(k, ' ' || chr(9)) AS BIGINT) END AS k, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS DECIMAL(18,2)) END AS v FROM t WHERE d IS NOT NULL AND k IS NOT NULL AND v IS NOT NULL),
totals AS (SELECT k AS k, sum(v) AS total FROM p WHERE d BETWEEN 2451392 AND 2451894 AND k IS NOT NULL AND v IS NOT NULL GROUP BY k),
sl AS (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text),
st AS (SELECT nullif(f[1], '') AS k, nullif(f[8], '') AS fl FROM sl),
sp AS (SELECT CASE WHEN regexp_full_match(k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(k, ' ' || chr(9)) AS BIGINT) END AS k, CASE WHEN regexp_full_match(fl, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(fl, ' ' || chr(9)) AS BIGINT) END AS fl FROM st WHERE k IS NOT NULL AND fl IS NOT NULL),
floors AS (SELECT k, max(fl) AS area FROM sp WHERE k IS NOT NULL AND fl IS NOT NULL GROUP BY k),
j AS (SELECT coalesce(a.k, b.k) AS store_sk, coalesce(a.total, 0) AS total, coalesce(b.area, 0) AS floor_space
      FROM totals a FULL JOIN floors b ON a.k = b.k)
SELECT store_sk, CAST(total AS DOUBLE) AS net_paid, floor_space FROM j WHERE total > 0
ORDER BY floor_space DESC, total DESC, CAST(store_sk AS VARCHAR) LIMIT 10
