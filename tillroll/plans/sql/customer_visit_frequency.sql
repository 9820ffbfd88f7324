-- Customers per number of distinct tickets, with what they paid.
WITH c AS (SELECT ss_customer_sk, count(DISTINCT ss_ticket_number) AS visits, coalesce(sum(ss_net_paid), 0) AS paid
           FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_customer_sk IS NOT NULL GROUP BY 1)
SELECT visits, count(*) AS customers, CAST(sum(paid) AS DOUBLE) AS net_paid FROM c GROUP BY 1
