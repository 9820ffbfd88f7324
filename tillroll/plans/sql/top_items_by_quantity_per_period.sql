-- Per sales period, the five items with the largest quantity, then key as text.
WITH t AS (SELECT CAST(CASE WHEN ss_sold_date_sk < 2451485 THEN 0 WHEN ss_sold_date_sk < 2451547 THEN 1 WHEN ss_sold_date_sk < 2451759 THEN 2 WHEN ss_sold_date_sk < 2451851 THEN 3 ELSE 4 END AS INTEGER) AS p, ss_item_sk AS i, sum(ss_quantity) AS q FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY q DESC, CAST(i AS VARCHAR)) AS rn FROM t)
SELECT p AS period, CAST(rn AS INTEGER) AS rank, i AS item_sk, CAST(q AS BIGINT) AS quantity FROM r WHERE rn <= 5
