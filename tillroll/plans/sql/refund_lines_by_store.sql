-- Refund lines (negative quantity) per store.
SELECT ss_store_sk AS store_sk, count(*) AS lines, CAST(sum(ss_quantity) AS BIGINT) AS quantity, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid
FROM store_sales WHERE ss_quantity < 0 AND ss_store_sk IS NOT NULL GROUP BY 1
