-- Per sale month, its net paid on the first day of the next month, in the end, and the day it settled.
WITH content AS (SELECT file, min(loaded_at) AS loaded_at, list(regexp_replace(line, '\r$', '') ORDER BY pos) AS lines
                 FROM store_sales_text GROUP BY file),
firsts AS (SELECT first_value(file) OVER (PARTITION BY lines ORDER BY loaded_at, file) AS file FROM content),
l AS (SELECT loaded_at, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text
      WHERE file IN (SELECT file FROM firsts)),
t AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS INTEGER) END AS d,
       CASE WHEN regexp_full_match(f[21], '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(f[21], ' ' || chr(9)) AS DECIMAL(28,2)) END AS paid
      FROM l),
m AS (SELECT CAST(date_trunc('month', DATE '1970-01-01' + (d - 2440588)) AS DATE) AS sale_month, day, sum(paid) AS paid
      FROM t WHERE d IS NOT NULL AND paid IS NOT NULL GROUP BY ALL),
k AS (SELECT a.sale_month, a.day, (SELECT sum(paid) FROM m b WHERE b.sale_month = a.sale_month AND b.day <= a.day) AS known,
             (SELECT sum(paid) FROM m b WHERE b.sale_month = a.sale_month) AS final FROM m a)
SELECT sale_month,
       CAST(coalesce((SELECT sum(paid) FROM m WHERE m.sale_month = k.sale_month
                      AND m.day <= k.sale_month + INTERVAL 1 MONTH), 0) AS DOUBLE) AS first_net_paid,
       CAST(any_value(final) AS DOUBLE) AS net_paid,
       min(day) FILTER (NOT EXISTS (SELECT 1 FROM k x WHERE x.sale_month = k.sale_month AND x.day >= k.day
                                    AND 100 * abs(x.known - x.final) > abs(x.final))) AS settled_on
FROM k GROUP BY sale_month
