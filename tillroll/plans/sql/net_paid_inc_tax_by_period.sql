-- Net paid including tax per sales period.
SELECT p AS period, CASE p WHEN 0 THEN 'medium sales' WHEN 1 THEN 'high sales' WHEN 2 THEN 'low sales' WHEN 3 THEN 'medium sales' ELSE 'high sales' END AS label,
       CAST(total AS DOUBLE) AS net_paid_inc_tax
FROM (SELECT CAST(CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1 WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3 ELSE 4 END AS INTEGER) AS p, sum(ss_net_paid_inc_tax) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_net_paid_inc_tax IS NOT NULL GROUP BY 1) t
