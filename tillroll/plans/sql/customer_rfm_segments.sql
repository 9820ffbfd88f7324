-- Scores from 1 to 5 by how many customers are strictly worse in recency, visits and net paid.
WITH c AS (SELECT ss_customer_sk AS customer_sk, 2451894 - max(ss_sold_date_sk) AS recency_days,
                  count(DISTINCT ss_ticket_number) AS visits, coalesce(sum(ss_net_paid), 0) AS paid
           FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_customer_sk IS NOT NULL GROUP BY 1)
SELECT customer_sk, recency_days, visits, CAST(paid AS DOUBLE) AS net_paid,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM c
