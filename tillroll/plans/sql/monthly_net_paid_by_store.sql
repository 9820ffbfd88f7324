-- Net paid per store and calendar month over the whole table.
SELECT ss_store_sk AS store_sk, CAST(year((DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER))) AS INTEGER) AS year, CAST(month((DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER))) AS INTEGER) AS month,
       CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid
FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2, 3
