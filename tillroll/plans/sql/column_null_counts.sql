-- Nulls per sales column beside the row count.
SELECT 'ss_sold_date_sk' AS column_name, count(*) - count(ss_sold_date_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_sold_time_sk' AS column_name, count(*) - count(ss_sold_time_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_item_sk' AS column_name, count(*) - count(ss_item_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_customer_sk' AS column_name, count(*) - count(ss_customer_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_cdemo_sk' AS column_name, count(*) - count(ss_cdemo_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_hdemo_sk' AS column_name, count(*) - count(ss_hdemo_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_addr_sk' AS column_name, count(*) - count(ss_addr_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_store_sk' AS column_name, count(*) - count(ss_store_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_promo_sk' AS column_name, count(*) - count(ss_promo_sk) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ticket_number' AS column_name, count(*) - count(ss_ticket_number) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_quantity' AS column_name, count(*) - count(ss_quantity) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_wholesale_cost' AS column_name, count(*) - count(ss_wholesale_cost) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_list_price' AS column_name, count(*) - count(ss_list_price) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_sales_price' AS column_name, count(*) - count(ss_sales_price) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ext_discount_amt' AS column_name, count(*) - count(ss_ext_discount_amt) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ext_sales_price' AS column_name, count(*) - count(ss_ext_sales_price) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ext_wholesale_cost' AS column_name, count(*) - count(ss_ext_wholesale_cost) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ext_list_price' AS column_name, count(*) - count(ss_ext_list_price) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_ext_tax' AS column_name, count(*) - count(ss_ext_tax) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_coupon_amt' AS column_name, count(*) - count(ss_coupon_amt) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_net_paid' AS column_name, count(*) - count(ss_net_paid) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_net_paid_inc_tax' AS column_name, count(*) - count(ss_net_paid_inc_tax) AS nulls, count(*) AS rows FROM store_sales
UNION ALL
SELECT 'ss_net_profit' AS column_name, count(*) - count(ss_net_profit) AS nulls, count(*) AS rows FROM store_sales
