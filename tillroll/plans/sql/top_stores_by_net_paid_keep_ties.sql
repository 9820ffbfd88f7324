-- Stores by net paid with ties kept, then key as text; rank from 1.
WITH t AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, CAST(k AS VARCHAR)) AS INTEGER) AS rank, k AS store_sk, CAST(total AS DOUBLE) AS net_paid
FROM t ORDER BY total DESC, CAST(k AS VARCHAR) LIMIT 10
