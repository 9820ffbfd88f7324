-- Store days more than three standard deviations above the store's daily mean.
WITH d AS (SELECT ss_store_sk AS s, ss_sold_date_sk AS dt, sum(ss_net_paid) AS np FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2),
s AS (SELECT s, dt, CAST(np AS DOUBLE) AS np, avg(CAST(np AS DOUBLE)) OVER w AS mean, stddev_pop(CAST(np AS DOUBLE)) OVER w AS sd, count(*) OVER w AS n
      FROM d WINDOW w AS (PARTITION BY s))
SELECT s AS store_sk, dt AS date_sk, np AS net_paid, mean, sd AS stddev FROM s WHERE n > 1 AND sd > 0 AND np > mean + 3 * sd
