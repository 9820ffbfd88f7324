-- Per store: lines, coupons, discounts and net paid.
SELECT ss_store_sk AS store_sk, count(*) AS lines, CAST(sum(ss_coupon_amt) AS DOUBLE) AS coupon_amt,
       CAST(sum(ss_ext_discount_amt) AS DOUBLE) AS discount_amt, CAST(sum(ss_net_paid) AS DOUBLE) AS net_paid
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894 AND ss_store_sk IS NOT NULL GROUP BY 1
