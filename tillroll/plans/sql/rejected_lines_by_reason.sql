-- Per fixed report and reason, the raw lines set aside and the first of them.
WITH l AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
sl AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text),
r AS (
SELECT 'stores' AS report, CASE WHEN pd IS NULL THEN 'unparsable sale date' WHEN pk IS NULL THEN 'unparsable store_sk'
       WHEN pd BETWEEN 2451392 AND 2451894 AND pv IS NULL THEN 'unparsable net_paid' END AS reason, file, pos
FROM (SELECT file, pos, CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS pd, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS DECIMAL(18,2)) END AS pv, d, v, k FROM
      (SELECT file, pos, nullif(f[1], '') AS d, nullif(f[21], '') AS v, nullif(f[8], '') AS k FROM l) x
      WHERE d IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL) y,
     LATERAL (SELECT CASE WHEN regexp_full_match(y.k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(y.k, ' ' || chr(9)) AS BIGINT) END AS pk) z
UNION ALL
SELECT 'items' AS report, CASE WHEN pd IS NULL THEN 'unparsable sale date' WHEN pk IS NULL THEN 'unparsable item_sk'
       WHEN pd BETWEEN 2451392 AND 2451894 AND pv IS NULL THEN 'unparsable quantity' END AS reason, file, pos
FROM (SELECT file, pos, CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS pd, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS INTEGER) END AS pv, d, v, k FROM
      (SELECT file, pos, nullif(f[1], '') AS d, nullif(f[11], '') AS v, nullif(f[3], '') AS k FROM l) x
      WHERE d IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL) y,
     LATERAL (SELECT CASE WHEN regexp_full_match(y.k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(y.k, ' ' || chr(9)) AS BIGINT) END AS pk) z
UNION ALL
SELECT 'days' AS report, CASE WHEN pd IS NULL THEN 'unparsable sale date' WHEN pk IS NULL THEN 'unparsable date_sk'
       WHEN pd BETWEEN 2451392 AND 2451894 AND pv IS NULL THEN 'unparsable net_paid_inc_tax' END AS reason, file, pos
FROM (SELECT file, pos, CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS pd, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS DECIMAL(18,2)) END AS pv, d, v FROM
      (SELECT file, pos, nullif(f[1], '') AS d, nullif(f[22], '') AS v FROM l) x
      WHERE d IS NOT NULL AND v IS NOT NULL) y,
     LATERAL (SELECT y.pd AS pk) z
UNION ALL
SELECT 'floor_space' AS report, CASE WHEN pd IS NULL THEN 'unparsable sale date' WHEN pk IS NULL THEN 'unparsable store_sk'
       WHEN pd BETWEEN 2451392 AND 2451894 AND pv IS NULL THEN 'unparsable net_paid' END AS reason, file, pos
FROM (SELECT file, pos, CASE WHEN regexp_full_match(d, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(d, ' ' || chr(9)) AS BIGINT) END AS pd, CASE WHEN regexp_full_match(v, '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(v, ' ' || chr(9)) AS DECIMAL(18,2)) END AS pv, d, v, k FROM
      (SELECT file, pos, nullif(f[1], '') AS d, nullif(f[21], '') AS v, nullif(f[8], '') AS k FROM l) x
      WHERE d IS NOT NULL AND v IS NOT NULL AND k IS NOT NULL) y,
     LATERAL (SELECT CASE WHEN regexp_full_match(y.k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(y.k, ' ' || chr(9)) AS BIGINT) END AS pk) z
UNION ALL
SELECT 'floor_space', CASE WHEN pk IS NULL THEN 'unparsable store_sk' WHEN pf IS NULL THEN 'unparsable floor_space' END, file, pos
FROM (SELECT file, pos, CASE WHEN regexp_full_match(k, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(k, ' ' || chr(9)) AS BIGINT) END AS pk, CASE WHEN regexp_full_match(fl, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(fl, ' ' || chr(9)) AS BIGINT) END AS pf FROM
      (SELECT file, pos, nullif(f[1], '') AS k, nullif(f[8], '') AS fl FROM sl) x WHERE k IS NOT NULL AND fl IS NOT NULL) y
)
SELECT report, reason, count(*) AS lines, min({'file': file, 'pos': pos}).file AS file, min({'file': file, 'pos': pos}).pos AS pos
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
