-- Per store, the number of tickets with each count of distinct items.
WITH t AS (SELECT ss_ticket_number, max(ss_store_sk) AS s, count(DISTINCT ss_item_sk) AS n FROM store_sales GROUP BY 1)
SELECT s AS store_sk, n AS items, count(*) AS tickets FROM t WHERE s IS NOT NULL GROUP BY 1, 2
