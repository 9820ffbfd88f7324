-- Items by quantity with ties kept, then key as text; rank from 1.
WITH t AS (SELECT ss_item_sk AS k, sum(ss_quantity) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_quantity IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, CAST(k AS VARCHAR)) AS INTEGER) AS rank, k AS item_sk, CAST(total AS BIGINT) AS quantity
FROM t ORDER BY total DESC, CAST(k AS VARCHAR) LIMIT 10
