-- Raw lines loaded more than two days after their sale date.
WITH l AS (SELECT file, pos, loaded_at, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text),
d AS (SELECT file, pos, loaded_at, CASE WHEN regexp_full_match(nullif(f[1], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[1], ''), ' ' || chr(9)) AS BIGINT) END AS date_sk FROM l),
x AS (SELECT *, CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) + 2440588 - date_sk AS late FROM d WHERE date_sk IS NOT NULL)
SELECT file, pos, date_sk, loaded_at, CAST(late AS INTEGER) AS days_late FROM x WHERE late > 2
