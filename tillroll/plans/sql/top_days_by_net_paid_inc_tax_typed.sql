-- Sale days by net paid including tax from the typed table; equal totals collapse.
WITH totals AS (SELECT ss_sold_date_sk AS k, sum(ss_net_paid_inc_tax) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_net_paid_inc_tax IS NOT NULL GROUP BY 1)
SELECT CAST(max(CAST(k AS VARCHAR)) AS BIGINT) AS date_sk, CAST(total AS DOUBLE) AS net_paid_inc_tax
FROM totals GROUP BY total ORDER BY total DESC LIMIT 10
