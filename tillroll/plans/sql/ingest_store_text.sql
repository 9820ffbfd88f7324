-- Good raw store lines typed into the 29 store columns.
WITH l AS (SELECT file, pos, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM store_text WHERE trim(regexp_replace(line, '\r$', '')) <> ''),
t AS (SELECT file, pos, f,
       CASE WHEN regexp_full_match(nullif(f[1], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[1], ''), ' ' || chr(9)) AS BIGINT) END AS s_store_sk,
       nullif(f[2], '') AS s_store_id,
       CASE WHEN regexp_full_match(nullif(f[3], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[3], '') AS DATE) END AS s_rec_start_date,
       CASE WHEN regexp_full_match(nullif(f[4], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(nullif(f[4], '') AS DATE) END AS s_rec_end_date,
       CASE WHEN regexp_full_match(nullif(f[5], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[5], ''), ' ' || chr(9)) AS BIGINT) END AS s_closed_date_sk,
       nullif(f[6], '') AS s_store_name,
       CASE WHEN regexp_full_match(nullif(f[7], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[7], ''), ' ' || chr(9)) AS INTEGER) END AS s_number_employees,
       CASE WHEN regexp_full_match(nullif(f[8], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[8], ''), ' ' || chr(9)) AS BIGINT) END AS s_floor_space,
       nullif(f[9], '') AS s_hours,
       nullif(f[10], '') AS s_manager,
       CASE WHEN regexp_full_match(nullif(f[11], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[11], ''), ' ' || chr(9)) AS INTEGER) END AS s_market_id,
       nullif(f[12], '') AS s_geography_class,
       nullif(f[13], '') AS s_market_desc,
       nullif(f[14], '') AS s_market_manager,
       CASE WHEN regexp_full_match(nullif(f[15], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[15], ''), ' ' || chr(9)) AS INTEGER) END AS s_division_id,
       nullif(f[16], '') AS s_division_name,
       CASE WHEN regexp_full_match(nullif(f[17], ''), '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(nullif(f[17], ''), ' ' || chr(9)) AS INTEGER) END AS s_company_id,
       nullif(f[18], '') AS s_company_name,
       nullif(f[19], '') AS s_street_number,
       nullif(f[20], '') AS s_street_name,
       nullif(f[21], '') AS s_street_type,
       nullif(f[22], '') AS s_suite_number,
       nullif(f[23], '') AS s_city,
       nullif(f[24], '') AS s_county,
       nullif(f[25], '') AS s_state,
       nullif(f[26], '') AS s_zip,
       nullif(f[27], '') AS s_country,
       CASE WHEN regexp_full_match(nullif(f[28], ''), '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(nullif(f[28], ''), ' ' || chr(9)) AS DECIMAL(5,2)) END AS s_gmt_offset,
       CASE WHEN regexp_full_match(nullif(f[29], ''), '[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*') THEN TRY_CAST(trim(nullif(f[29], ''), ' ' || chr(9)) AS DECIMAL(5,2)) END AS s_tax_precentage
FROM l)
SELECT s_store_sk, s_store_id, s_rec_start_date, s_rec_end_date, s_closed_date_sk, s_store_name, s_number_employees, s_floor_space, s_hours, s_manager, s_market_id, s_geography_class, s_market_desc, s_market_manager, s_division_id, s_division_name, s_company_id, s_company_name, s_street_number, s_street_name, s_street_type, s_suite_number, s_city, s_county, s_state, s_zip, s_country, s_gmt_offset, s_tax_precentage, file, pos FROM t
WHERE len(f) >= 29
  AND (nullif(f[1], '') IS NULL OR s_store_sk IS NOT NULL)
  AND (nullif(f[3], '') IS NULL OR s_rec_start_date IS NOT NULL)
  AND (nullif(f[4], '') IS NULL OR s_rec_end_date IS NOT NULL)
  AND (nullif(f[5], '') IS NULL OR s_closed_date_sk IS NOT NULL)
  AND (nullif(f[7], '') IS NULL OR s_number_employees IS NOT NULL)
  AND (nullif(f[8], '') IS NULL OR s_floor_space IS NOT NULL)
  AND (nullif(f[11], '') IS NULL OR s_market_id IS NOT NULL)
  AND (nullif(f[15], '') IS NULL OR s_division_id IS NOT NULL)
  AND (nullif(f[17], '') IS NULL OR s_company_id IS NOT NULL)
  AND (nullif(f[28], '') IS NULL OR s_gmt_offset IS NOT NULL)
  AND (nullif(f[29], '') IS NULL OR s_tax_precentage IS NOT NULL)
