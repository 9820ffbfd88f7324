-- Per store, the five items with the largest quantity, then key as text.
WITH t AS (SELECT ss_store_sk AS s, ss_item_sk AS i, sum(ss_quantity) AS q FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY q DESC, CAST(i AS VARCHAR)) AS rn FROM t)
SELECT s AS store_sk, CAST(rn AS INTEGER) AS rank, i AS item_sk, CAST(q AS BIGINT) AS quantity FROM r WHERE rn <= 5
