-- Customers by net paid across stores, then key; rank from 1.
WITH t AS (SELECT ss_customer_sk AS k, sum(ss_net_paid) AS total, count(DISTINCT ss_ticket_number) AS tickets
           FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_customer_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, k) AS INTEGER) AS rank, k AS customer_sk, CAST(total AS DOUBLE) AS net_paid, tickets
FROM t ORDER BY total DESC, k LIMIT 10
