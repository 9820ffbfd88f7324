-- Per store: distinct customers, distinct tickets and rows.
SELECT ss_store_sk AS store_sk, count(DISTINCT ss_customer_sk) AS customers, count(DISTINCT ss_ticket_number) AS tickets, count(*) AS rows
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL GROUP BY 1
