-- All four fixed reports from raw lines, with keys as written and amounts in any floating-point form.
WITH l AS (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
t AS (SELECT nullif(f[1], '') AS d, nullif(f[3], '') AS item, nullif(f[8], '') AS store, nullif(f[11], '') AS quantity,
             nullif(f[21], '') AS paid, nullif(f[22], '') AS taxed FROM l),
dated AS (SELECT * FROM t WHERE regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS INTEGER) BETWEEN 2451392 AND 2451894),
entries AS (
  SELECT 'stores' AS report, store AS key, CASE WHEN regexp_full_match(paid, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') THEN TRY_CAST(trim(paid, ' ' || chr(9)) AS DECIMAL(38,12)) END AS v FROM dated
  UNION ALL SELECT 'items', item, CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN CAST(TRY_CAST(quantity AS INTEGER) AS DECIMAL(38,12)) END FROM dated
  UNION ALL SELECT 'days', d, CASE WHEN regexp_full_match(taxed, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') THEN TRY_CAST(trim(taxed, ' ' || chr(9)) AS DECIMAL(38,12)) END FROM dated),
totals AS (SELECT report, key, sum(v) AS total FROM entries WHERE key IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2),
floors AS (SELECT key, max(TRY_CAST(v AS BIGINT)) AS floor_space FROM
  (SELECT nullif(f[1], '') AS key, nullif(f[8], '') AS v FROM
    (SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text))
  WHERE key IS NOT NULL AND regexp_full_match(v, '[+-]?[0-9]+') GROUP BY 1),
rows AS (
  SELECT report, max(key) AS key, total, CAST(NULL AS BIGINT) AS floor_space FROM totals GROUP BY report, total
  UNION ALL SELECT 'floor_space', key, total, coalesce(floor_space, 0) FROM totals LEFT JOIN floors USING (key)
  WHERE report = 'stores' AND total > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report ORDER BY floor_space DESC, total DESC, key) AS rank FROM rows)
SELECT report, CAST(rank AS INTEGER) AS rank, key, CAST(total AS DOUBLE) AS total, floor_space FROM ranked WHERE rank <= 10
