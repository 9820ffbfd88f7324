-- The change of each store's net paid from 1999 to 2000, split into volume, price and mix.
WITH u AS (SELECT ss_store_sk AS store_sk, ss_item_sk AS i, ss_quantity AS q, ss_net_paid AS v,
                  ss_sold_date_sk >= 2451545 AS later FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2451180 AND 2451910 AND ss_store_sk IS NOT NULL AND ss_quantity IS NOT NULL
             AND ss_net_paid IS NOT NULL),
i AS (SELECT store_sk, i, coalesce(sum(v) FILTER (NOT later), 0) AS v1, coalesce(sum(v) FILTER (later), 0) AS v2,
             coalesce(sum(q) FILTER (NOT later), 0) AS q1, coalesce(sum(q) FILTER (later), 0) AS q2
      FROM u GROUP BY ALL),
s AS (SELECT store_sk, CAST(sum(v1) AS DOUBLE) AS b, CAST(sum(v2) AS DOUBLE) AS a, sum(q1) AS q1, sum(q2) AS q2,
             coalesce(sum(CAST(v2 AS DOUBLE) - q2 * CAST(v1 AS DOUBLE) / q1) FILTER (q1 > 0 AND q2 > 0), 0) AS p
      FROM i GROUP BY 1),
e AS (SELECT *, CASE WHEN q1 > 0 AND q2 > 0 THEN (q2 - q1) * b / q1 END AS volume FROM s)
SELECT store_sk, b AS net_paid_before, a AS net_paid_after, volume AS volume_effect,
       CASE WHEN volume IS NOT NULL THEN p END AS price_effect, a - b - volume - p AS mix_effect FROM e
