-- Share of each first-purchase month's customers who buy again, by months since.
WITH a AS (SELECT DISTINCT ss_customer_sk AS c, date_trunc('month', DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS m
           FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL),
f AS (SELECT c, m, min(m) OVER (PARTITION BY c) AS cohort FROM a),
n AS (SELECT cohort, count(DISTINCT c) AS customers FROM f GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, m) AS INTEGER) AS months_later,
       customers AS cohort_customers, count(*) AS active_customers, count(*) / customers AS share
FROM f JOIN n USING (cohort) GROUP BY cohort, m, customers
