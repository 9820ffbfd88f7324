-- Daily net paid including tax from raw lines, with each day's sales period.
WITH l AS (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
t AS (SELECT nullif(f[1], '') AS d, nullif(f[22], '') AS v FROM l),
p AS (SELECT CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS d, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS DECIMAL(18,2)) END AS v FROM t WHERE d IS NOT NULL AND v IS NOT NULL),
totals AS (SELECT d AS k, sum(v) AS total FROM p WHERE d BETWEEN 2451392 AND 2451894 AND v IS NOT NULL GROUP BY d)
SELECT k AS date_sk, CAST(total AS DOUBLE) AS net_paid_inc_tax, CAST(CASE WHEN k < 2451485 THEN 0 WHEN k < 2451547 THEN 1 WHEN k < 2451759 THEN 2 WHEN k < 2451851 THEN 3 ELSE 4 END AS INTEGER) AS period FROM totals
