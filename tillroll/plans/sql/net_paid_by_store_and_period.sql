-- Net paid and lines per store and sales period.
SELECT ss_store_sk AS store_sk, CAST(CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1 WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3 ELSE 4 END AS INTEGER) AS period, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid, count(*) AS lines
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2
