-- Item pairs on at least max(2, ceil(0.001 x tickets)) tickets.
WITH ti AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales WHERE ss_ticket_number IS NOT NULL),
n AS (SELECT count(DISTINCT t) AS n FROM ti),
pairs AS (SELECT a.i AS item_a, b.i AS item_b, count(*) AS tickets FROM ti a JOIN ti b ON a.t = b.t AND a.i < b.i GROUP BY 1, 2)
SELECT item_a, item_b, tickets, CAST(tickets AS DOUBLE) / n AS support FROM pairs, n WHERE tickets >= greatest(2, ceil(0.001 * n))
