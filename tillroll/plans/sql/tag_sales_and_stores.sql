-- Qualifying sales rows and store rows stacked, labelled by source.
SELECT 'Sales' AS source, ss_store_sk AS store_sk, CAST(ss_net_paid AS DOUBLE) AS net_paid, CAST(NULL AS BIGINT) AS floor_space
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
UNION ALL
SELECT 'Store', s_store_sk, CAST(NULL AS DOUBLE), s_floor_space FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL
