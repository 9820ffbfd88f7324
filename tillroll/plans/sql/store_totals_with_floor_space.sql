-- Every store key from either table with its net paid total and floor space, 0 when missing.
SELECT coalesce(a.k, b.k) AS store_sk, CAST(coalesce(a.total, 0) AS DOUBLE) AS net_paid, coalesce(b.area, 0) AS floor_space
FROM (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1) a FULL JOIN (SELECT s_store_sk AS k, max(s_floor_space) AS area FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1) b ON a.k = b.k
