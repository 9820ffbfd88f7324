-- The ten tickets with the largest net paid, then ticket number.
WITH t AS (SELECT ss_ticket_number AS k, max(ss_store_sk) AS s, sum(ss_net_paid) AS total FROM store_sales GROUP BY 1)
SELECT k AS ticket_number, s AS store_sk, CAST(total AS DOUBLE) AS net_paid FROM t WHERE total IS NOT NULL ORDER BY total DESC, k LIMIT 10
