-- Daily and running net paid per store within the date range.
WITH d AS (SELECT ss_store_sk AS s, ss_sold_date_sk AS dt, sum(ss_net_paid) AS np FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2)
SELECT s AS store_sk, dt AS date_sk, CAST(np AS DOUBLE) AS net_paid,
       CAST(sum(np) OVER (PARTITION BY s ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_net_paid FROM d
