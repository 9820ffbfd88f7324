-- Raw lines that stop a fixed report under strict number parsing, per report.
WITH l AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
t AS (SELECT file, pos, nullif(f[1], '') AS d, nullif(f[3], '') AS i, nullif(f[8], '') AS s, nullif(f[11], '') AS q,
             nullif(f[21], '') AS m, nullif(f[22], '') AS x FROM l),
sl AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text),
st AS (SELECT file, pos, nullif(f[1], '') AS k, nullif(f[8], '') AS fl FROM sl)
SELECT 'stores' AS report, file, pos FROM t
WHERE d IS NOT NULL AND s IS NOT NULL AND m IS NOT NULL AND (NOT (regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL) OR (coalesce(TRY_CAST(d AS BIGINT) BETWEEN 2451392 AND 2451894, false) AND NOT regexp_full_match(m, '[ \t]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[ \t]*')))
UNION ALL
SELECT 'floor_space', file, pos FROM t
WHERE d IS NOT NULL AND s IS NOT NULL AND m IS NOT NULL AND (NOT (regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL) OR (coalesce(TRY_CAST(d AS BIGINT) BETWEEN 2451392 AND 2451894, false) AND NOT regexp_full_match(m, '[ \t]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[ \t]*')))
UNION ALL
SELECT 'items', file, pos FROM t
WHERE d IS NOT NULL AND i IS NOT NULL AND q IS NOT NULL AND (NOT (regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL) OR (coalesce(TRY_CAST(d AS BIGINT) BETWEEN 2451392 AND 2451894, false) AND NOT (regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL)))
UNION ALL
SELECT 'days', file, pos FROM t
WHERE d IS NOT NULL AND x IS NOT NULL AND (NOT (regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL) OR (coalesce(TRY_CAST(d AS BIGINT) BETWEEN 2451392 AND 2451894, false) AND NOT regexp_full_match(x, '[ \t]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[ \t]*')))
UNION ALL
SELECT 'floor_space', file, pos FROM st WHERE k IS NOT NULL AND fl IS NOT NULL AND NOT (regexp_full_match(fl, '[+-]?[0-9]+') AND TRY_CAST(fl AS BIGINT) IS NOT NULL)
