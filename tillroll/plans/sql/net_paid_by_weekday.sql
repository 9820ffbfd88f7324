-- Net paid by ISO weekday over the date range.
SELECT CAST(isodow((DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER))) AS INTEGER) AS weekday, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_net_paid IS NOT NULL GROUP BY 1
