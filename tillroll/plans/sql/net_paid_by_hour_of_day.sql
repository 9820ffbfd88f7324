-- Net paid and lines per store and hour of the day.
SELECT ss_store_sk AS store_sk, CAST(floor(ss_sold_time_sk / 3600) AS INTEGER) AS hour, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid, count(*) AS lines
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_sold_time_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2
