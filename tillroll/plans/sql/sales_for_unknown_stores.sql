-- Sales per store key that no store row has.
SELECT ss_store_sk AS store_sk, count(*) AS lines, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid FROM store_sales
WHERE ss_store_sk IS NOT NULL AND ss_store_sk NOT IN (SELECT s_store_sk FROM store WHERE s_store_sk IS NOT NULL) GROUP BY 1
