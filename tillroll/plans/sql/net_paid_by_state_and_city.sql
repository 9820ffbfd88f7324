-- Net paid by (state, city), by state and in total.
WITH t AS (SELECT ss_store_sk AS k, sum(ss_net_paid) AS total FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL GROUP BY 1), loc AS (SELECT s_store_sk AS k, max(s_state) AS state FROM store WHERE s_store_sk IS NOT NULL AND s_state IS NOT NULL GROUP BY 1),
loc2 AS (SELECT l.k, l.state, max(s.s_city) AS city FROM loc l JOIN store s ON s.s_store_sk = l.k AND s.s_state = l.state GROUP BY 1, 2),
p AS (SELECT t.total, loc2.state, loc2.city FROM t LEFT JOIN loc2 ON t.k = loc2.k)
SELECT CAST(CASE GROUPING(state, city) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level, state, city, CAST(sum(total) AS DOUBLE) AS net_paid
FROM p GROUP BY ROLLUP (state, city)
