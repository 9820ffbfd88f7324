-- Refunds and the units that earlier purchases of the same customer and item explain, line by line.
WITH l AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i, ss_customer_sk AS c, ss_sold_date_sk AS d,
                  ss_store_sk AS s, CAST(ss_quantity AS BIGINT) AS q FROM store_sales WHERE ss_quantity <> 0),
r AS (SELECT *, sum(q) OVER (PARTITION BY c, i ORDER BY d, q < 0, t ROWS UNBOUNDED PRECEDING) AS run
      FROM l WHERE c IS NOT NULL AND d IS NOT NULL),
b AS (SELECT *, run - least(0, min(run) OVER (PARTITION BY c, i ORDER BY d, q < 0, t ROWS UNBOUNDED PRECEDING)) AS bal
      FROM r),
m AS (SELECT *, coalesce(lag(bal) OVER (PARTITION BY c, i ORDER BY d, q < 0, t), 0) - bal AS took FROM b)
SELECT t AS ticket_number, i AS item_sk, c AS customer_sk, d AS date_sk, s AS store_sk, -q AS refunded_units,
       CAST(took AS BIGINT) AS covered_units FROM m WHERE q < 0
UNION ALL SELECT t, i, c, d, s, -q, NULL FROM l WHERE q < 0 AND (c IS NULL OR d IS NULL)
