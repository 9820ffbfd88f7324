-- Items by quantity from the typed table; equal totals collapse to the greatest key as text.
WITH totals AS (SELECT ss_item_sk AS k, sum(ss_quantity) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_quantity IS NOT NULL GROUP BY 1)
SELECT CAST(max(CAST(k AS VARCHAR)) AS BIGINT) AS item_sk, CAST(total AS BIGINT) AS quantity
FROM totals GROUP BY total ORDER BY total DESC LIMIT 10
