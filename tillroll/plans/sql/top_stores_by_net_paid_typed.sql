-- Stores by net paid from the typed table; equal totals collapse to the greatest key as text.
WITH totals AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1)
SELECT CAST(max(CAST(k AS VARCHAR)) AS BIGINT) AS store_sk, CAST(total AS DOUBLE) AS net_paid
FROM totals GROUP BY total ORDER BY total DESC LIMIT 10
