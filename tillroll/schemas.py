"""Column layouts of the sales fact and the store dimension.

The raw text forms list the same columns in the same order, one field per
column, separated by '|'.  Positions below are zero-based.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(7, 2)
RATE = T.DecimalType(5, 2)

STORE_SALES_COLUMNS = (
    ("ss_sold_date_sk", T.LongType()),
    ("ss_sold_time_sk", T.LongType()),
    ("ss_item_sk", T.LongType()),
    ("ss_customer_sk", T.LongType()),
    ("ss_cdemo_sk", T.LongType()),
    ("ss_hdemo_sk", T.LongType()),
    ("ss_addr_sk", T.LongType()),
    ("ss_store_sk", T.LongType()),
    ("ss_promo_sk", T.LongType()),
    ("ss_ticket_number", T.LongType()),
    ("ss_quantity", T.IntegerType()),
    ("ss_wholesale_cost", MONEY),
    ("ss_list_price", MONEY),
    ("ss_sales_price", MONEY),
    ("ss_ext_discount_amt", MONEY),
    ("ss_ext_sales_price", MONEY),
    ("ss_ext_wholesale_cost", MONEY),
    ("ss_ext_list_price", MONEY),
    ("ss_ext_tax", MONEY),
    ("ss_coupon_amt", MONEY),
    ("ss_net_paid", MONEY),
    ("ss_net_paid_inc_tax", MONEY),
    ("ss_net_profit", MONEY),
)

STORE_COLUMNS = (
    ("s_store_sk", T.LongType()),
    ("s_store_id", T.StringType()),
    ("s_rec_start_date", T.DateType()),
    ("s_rec_end_date", T.DateType()),
    ("s_closed_date_sk", T.LongType()),
    ("s_store_name", T.StringType()),
    ("s_number_employees", T.IntegerType()),
    ("s_floor_space", T.LongType()),
    ("s_hours", T.StringType()),
    ("s_manager", T.StringType()),
    ("s_market_id", T.IntegerType()),
    ("s_geography_class", T.StringType()),
    ("s_market_desc", T.StringType()),
    ("s_market_manager", T.StringType()),
    ("s_division_id", T.IntegerType()),
    ("s_division_name", T.StringType()),
    ("s_company_id", T.IntegerType()),
    ("s_company_name", T.StringType()),
    ("s_street_number", T.StringType()),
    ("s_street_name", T.StringType()),
    ("s_street_type", T.StringType()),
    ("s_suite_number", T.StringType()),
    ("s_city", T.StringType()),
    ("s_county", T.StringType()),
    ("s_state", T.StringType()),
    ("s_zip", T.StringType()),
    ("s_country", T.StringType()),
    ("s_gmt_offset", RATE),
    ("s_tax_precentage", RATE),
)

STORE_SALES_NAMES = tuple(name for name, _ in STORE_SALES_COLUMNS)
STORE_NAMES = tuple(name for name, _ in STORE_COLUMNS)

# Positions of the sales fields that reports read.
SALE_DATE = STORE_SALES_NAMES.index("ss_sold_date_sk")
ITEM = STORE_SALES_NAMES.index("ss_item_sk")
CUSTOMER = STORE_SALES_NAMES.index("ss_customer_sk")
STORE = STORE_SALES_NAMES.index("ss_store_sk")
TICKET = STORE_SALES_NAMES.index("ss_ticket_number")
QUANTITY = STORE_SALES_NAMES.index("ss_quantity")
NET_PAID = STORE_SALES_NAMES.index("ss_net_paid")
NET_PAID_INC_TAX = STORE_SALES_NAMES.index("ss_net_paid_inc_tax")

# Positions of the store fields the floor-space report reads.
STORE_KEY = STORE_NAMES.index("s_store_sk")
FLOOR_SPACE = STORE_NAMES.index("s_floor_space")


def struct_type(columns) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


STORE_SALES_SCHEMA = struct_type(STORE_SALES_COLUMNS)
STORE_SCHEMA = struct_type(STORE_COLUMNS)
