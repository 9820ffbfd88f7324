-- Files whose lines repeat an earlier file exactly, with the first such file.
WITH f AS (SELECT file, min(loaded_at) AS loaded_at, list(regexp_replace(line, '\r$', '') ORDER BY pos) AS content, count(*) AS lines
           FROM store_sales_text GROUP BY file),
r AS (SELECT file, lines, first_value(file) OVER (PARTITION BY content ORDER BY loaded_at, file) AS same_as FROM f)
SELECT file, same_as, lines FROM r WHERE file <> same_as
