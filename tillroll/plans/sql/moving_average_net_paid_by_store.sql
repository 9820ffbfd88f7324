-- Seven-day trailing average of daily net paid per store, empty days as zero.
WITH d AS (SELECT ss_store_sk AS s, ss_sold_date_sk AS dt, sum(ss_net_paid) AS np FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2),
span AS (SELECT s, min(dt) AS lo, max(dt) AS hi FROM d GROUP BY s),
cal AS (SELECT s, unnest(range(lo, hi + 1)) AS dt FROM span),
dense AS (SELECT cal.s, cal.dt, coalesce(d.np, 0) AS np FROM cal LEFT JOIN d ON cal.s = d.s AND cal.dt = d.dt)
SELECT s AS store_sk, dt AS date_sk, CAST(np AS DOUBLE) AS net_paid,
       CAST(sum(np) OVER (PARTITION BY s ORDER BY dt RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / least(7, dt - 2451392 + 1) AS avg_7d
FROM dense
