-- Items in classes by the share of net paid that better-selling items bring in.
WITH t AS (SELECT ss_item_sk AS item_sk, sum(ss_net_paid) AS total FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_net_paid IS NOT NULL GROUP BY 1),
s AS (SELECT item_sk, total, coalesce(CAST(sum(greatest(total, 0)) OVER (ORDER BY total DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS DOUBLE), 0)
             / CAST((SELECT sum(greatest(total, 0)) FROM t) AS DOUBLE) AS share_before FROM t)
SELECT item_sk, CAST(total AS DOUBLE) AS net_paid, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class FROM s
