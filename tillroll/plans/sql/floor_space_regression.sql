-- Least-squares fit of store net paid on floor space.
WITH a AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1), b AS (SELECT s_store_sk AS k, max(s_floor_space) AS area FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1),
pts AS (SELECT CAST(area AS DOUBLE) AS x, CAST(total AS DOUBLE) AS y FROM a JOIN b USING (k) WHERE area > 0 AND total > 0),
fit AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, var_pop(x) AS vx FROM pts)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN r2 END AS r2 FROM fit
