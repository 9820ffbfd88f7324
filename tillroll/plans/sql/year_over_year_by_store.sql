-- Yearly net paid per store beside the previous year's and the relative change.
WITH y AS (SELECT ss_store_sk AS s, CAST(year((DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER))) AS INTEGER) AS yr, sum(ss_net_paid) AS np FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1, 2)
SELECT a.s AS store_sk, a.yr AS year, CAST(a.np AS DOUBLE) AS net_paid, CAST(b.np AS DOUBLE) AS prev_net_paid,
       CASE WHEN b.np <> 0 THEN CAST(a.np - b.np AS DOUBLE) / CAST(b.np AS DOUBLE) END AS change
FROM y a LEFT JOIN y b ON a.s = b.s AND b.yr = a.yr - 1
