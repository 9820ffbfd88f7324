-- Selling stores by floor space, then net paid, then key as text, from the typed tables.
WITH j AS (SELECT a.k AS store_sk, a.total, coalesce(b.area, 0) AS floor_space
           FROM (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1) a LEFT JOIN (SELECT s_store_sk AS k, max(s_floor_space) AS area FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1) b ON a.k = b.k)
SELECT store_sk, CAST(total AS DOUBLE) AS net_paid, floor_space FROM j WHERE total > 0
ORDER BY floor_space DESC, total DESC, CAST(store_sk AS VARCHAR) LIMIT 10
