-- Per store, the three sale days with the largest net paid, then date.
WITH t AS (SELECT ss_store_sk AS s, ss_sold_date_sk AS dt, sum(ss_net_paid) AS np FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY np DESC, dt) AS rn FROM t)
SELECT s AS store_sk, CAST(rn AS INTEGER) AS rank, dt AS date_sk, CAST(np AS DOUBLE) AS net_paid FROM r WHERE rn <= 3
