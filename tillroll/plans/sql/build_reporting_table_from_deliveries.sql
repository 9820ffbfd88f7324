-- Delivered sales lines typed and joined to their store, without resent files and bad lines.
WITH content AS (SELECT file, min(loaded_at) AS loaded_at, list(regexp_replace(line, '\r$', '') ORDER BY pos) AS lines
                 FROM store_sales_text GROUP BY file),
firsts AS (SELECT first_value(file) OVER (PARTITION BY lines ORDER BY loaded_at, file) AS file FROM content),
l AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_sales_text
      WHERE file IN (SELECT file FROM firsts) AND trim(regexp_replace(line, '\r$', '')) <> ''),
t AS (SELECT file, pos, f,
       CASE WHEN regexp_full_match(nullif(f[1], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS INTEGER) END AS date_sk,
       CASE WHEN regexp_full_match(nullif(f[3], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS BIGINT) END AS item_sk,
       CASE WHEN regexp_full_match(nullif(f[4], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) END AS customer_sk,
       CASE WHEN regexp_full_match(nullif(f[8], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[8], ' ' || chr(9)) AS BIGINT) END AS store_sk,
       CASE WHEN regexp_full_match(nullif(f[10], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[10], ' ' || chr(9)) AS BIGINT) END AS ticket_number,
       CASE WHEN regexp_full_match(nullif(f[11], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[11], ' ' || chr(9)) AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(nullif(f[21], ''), '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(f[21], ' ' || chr(9)) AS DECIMAL(7,2)) END AS net_paid
FROM l),
s AS (SELECT s_store_sk AS store_sk, max(s_state) AS state, max(s_floor_space) AS floor_space FROM store
      WHERE s_store_sk IS NOT NULL GROUP BY 1)
SELECT file, pos, CAST(DATE '1970-01-01' + (date_sk - 2440588) AS DATE) AS sale_date, store_sk, state, floor_space, item_sk,
       customer_sk, ticket_number, quantity, net_paid
FROM t LEFT JOIN s USING (store_sk)
WHERE len(f) >= 23 AND item_sk IS NOT NULL AND ticket_number IS NOT NULL
  AND (nullif(f[1], '') IS NULL OR date_sk IS NOT NULL)
  AND (nullif(f[3], '') IS NULL OR item_sk IS NOT NULL)
  AND (nullif(f[4], '') IS NULL OR customer_sk IS NOT NULL)
  AND (nullif(f[8], '') IS NULL OR store_sk IS NOT NULL)
  AND (nullif(f[10], '') IS NULL OR ticket_number IS NOT NULL)
  AND (nullif(f[11], '') IS NULL OR quantity IS NOT NULL)
  AND (nullif(f[21], '') IS NULL OR net_paid IS NOT NULL)
