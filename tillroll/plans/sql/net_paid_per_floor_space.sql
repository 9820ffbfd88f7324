-- Net paid per square foot of selling stores with a floor space.
SELECT k AS store_sk, CAST(total AS DOUBLE) AS net_paid, area AS floor_space, CAST(total AS DOUBLE) / area AS net_paid_per_sqft
FROM (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1) a JOIN (SELECT s_store_sk AS k, max(s_floor_space) AS area FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1) b USING (k) WHERE total > 0 AND area > 0
