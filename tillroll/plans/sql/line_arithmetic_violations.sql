-- Sales rows breaking an arithmetic rule, one row per broken rule.
SELECT ss_ticket_number, ss_item_sk, 'ext_sales' AS rule FROM store_sales WHERE ss_ext_sales_price <> ss_sales_price * ss_quantity
UNION ALL SELECT ss_ticket_number, ss_item_sk, 'ext_list' FROM store_sales WHERE ss_ext_list_price <> ss_list_price * ss_quantity
UNION ALL SELECT ss_ticket_number, ss_item_sk, 'net_paid' FROM store_sales WHERE ss_net_paid <> ss_ext_sales_price - ss_coupon_amt
UNION ALL SELECT ss_ticket_number, ss_item_sk, 'inc_tax' FROM store_sales WHERE ss_net_paid_inc_tax <> ss_net_paid + ss_ext_tax
UNION ALL SELECT ss_ticket_number, ss_item_sk, 'profit' FROM store_sales WHERE ss_net_profit <> ss_net_paid - ss_ext_wholesale_cost
