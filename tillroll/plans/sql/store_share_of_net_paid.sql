-- Each store's net paid and its share of the total.
WITH t AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1), g AS (SELECT CAST(sum(total) AS DOUBLE) AS g FROM t)
SELECT k AS store_sk, CAST(total AS DOUBLE) AS net_paid, CASE WHEN g <> 0 THEN CAST(total AS DOUBLE) / g END AS share FROM t, g
