-- Net paid and lines per store and sale date over the whole table.
SELECT ss_store_sk AS store_sk, ss_sold_date_sk AS date_sk, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid, count(*) AS lines
FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2
