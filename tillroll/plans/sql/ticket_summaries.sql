-- One summary row per ticket.
SELECT ss_ticket_number AS ticket_number, max(ss_store_sk) AS store_sk, max(ss_sold_date_sk) AS date_sk, count(*) AS rows,
       count(DISTINCT ss_item_sk) AS items, CAST(sum(ss_quantity) AS BIGINT) AS quantity, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid
FROM store_sales GROUP BY 1
