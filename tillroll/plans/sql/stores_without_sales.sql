-- Store keys with no qualifying sale in the date range.
SELECT s_store_sk AS store_sk, max(s_floor_space) AS floor_space FROM store
WHERE s_store_sk IS NOT NULL AND s_store_sk NOT IN (SELECT ss_store_sk FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL)
GROUP BY 1
