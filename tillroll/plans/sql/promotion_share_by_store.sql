-- Per store: net paid, the part under a promotion, and its share.
WITH t AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total, sum(CASE WHEN ss_promo_sk IS NOT NULL THEN ss_net_paid ELSE 0 END) AS promo
           FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1)
SELECT k AS store_sk, CAST(total AS DOUBLE) AS net_paid, CAST(promo AS DOUBLE) AS promo_net_paid,
       CASE WHEN total <> 0 THEN CAST(promo AS DOUBLE) / CAST(total AS DOUBLE) END AS promo_share FROM t
