-- Sales rows with gaps filled from their ticket's other rows and from the line's amounts.
WITH t AS (SELECT ss_ticket_number AS n,
    CASE WHEN count(DISTINCT ss_sold_date_sk) = 1 THEN max(ss_sold_date_sk) END AS d,
    CASE WHEN count(DISTINCT ss_sold_time_sk) = 1 THEN max(ss_sold_time_sk) END AS tm,
    CASE WHEN count(DISTINCT ss_customer_sk) = 1 THEN max(ss_customer_sk) END AS c,
    CASE WHEN count(DISTINCT ss_cdemo_sk) = 1 THEN max(ss_cdemo_sk) END AS cd,
    CASE WHEN count(DISTINCT ss_hdemo_sk) = 1 THEN max(ss_hdemo_sk) END AS hd,
    CASE WHEN count(DISTINCT ss_addr_sk) = 1 THEN max(ss_addr_sk) END AS a,
    CASE WHEN count(DISTINCT ss_store_sk) = 1 THEN max(ss_store_sk) END AS s
  FROM store_sales GROUP BY 1),
p AS (SELECT *, coalesce(ss_net_paid, TRY_CAST(ss_ext_sales_price - ss_coupon_amt AS DECIMAL(7,2))) AS paid
      FROM store_sales LEFT JOIN t ON n = ss_ticket_number),
q AS (SELECT *, coalesce(ss_net_paid_inc_tax, TRY_CAST(paid + ss_ext_tax AS DECIMAL(7,2))) AS taxed FROM p)
SELECT coalesce(ss_sold_date_sk, d) AS ss_sold_date_sk, coalesce(ss_sold_time_sk, tm) AS ss_sold_time_sk, ss_item_sk,
  coalesce(ss_customer_sk, c) AS ss_customer_sk, coalesce(ss_cdemo_sk, cd) AS ss_cdemo_sk,
  coalesce(ss_hdemo_sk, hd) AS ss_hdemo_sk, coalesce(ss_addr_sk, a) AS ss_addr_sk,
  coalesce(ss_store_sk, s) AS ss_store_sk, ss_promo_sk, ss_ticket_number, ss_quantity, ss_wholesale_cost,
  ss_list_price, ss_sales_price, ss_ext_discount_amt, ss_ext_sales_price, ss_ext_wholesale_cost, ss_ext_list_price,
  ss_ext_tax, ss_coupon_amt, paid AS ss_net_paid, taxed AS ss_net_paid_inc_tax, ss_net_profit,
  CAST((ss_sold_date_sk IS NULL AND d IS NOT NULL)::INT + (ss_sold_time_sk IS NULL AND tm IS NOT NULL)::INT
     + (ss_customer_sk IS NULL AND c IS NOT NULL)::INT + (ss_cdemo_sk IS NULL AND cd IS NOT NULL)::INT
     + (ss_hdemo_sk IS NULL AND hd IS NOT NULL)::INT + (ss_addr_sk IS NULL AND a IS NOT NULL)::INT
     + (ss_store_sk IS NULL AND s IS NOT NULL)::INT + (ss_net_paid IS NULL AND paid IS NOT NULL)::INT
     + (ss_net_paid_inc_tax IS NULL AND taxed IS NOT NULL)::INT AS INT) AS filled
FROM q
