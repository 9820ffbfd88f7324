"""The fixed reports over the typed sales and store tables, and their pieces.

The same sums and rankings as `line_reports`, reading Parquet: the date range
and the non-null tests reach the scan as pushed filters and only the columns a
report needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START
from tillroll.functions.dates import period_label, period_of
from tillroll.operators.aggregates import one_per_key, sum_by
from tillroll.operators.filters import having_positive, in_date_range, require_fields
from tillroll.operators.joins import join_with_defaults
from tillroll.operators.ranking import key_text, top_k_distinct_totals, top_k_per_group, with_position
from tillroll.operators.union import union_tagged
from tillroll.sources import tables


def sales_in_range(sales: DataFrame, start: int, end: int, required: list[str]) -> DataFrame:
    """Sales rows dated start..end (inclusive) whose `required` columns are non-null."""
    return require_fields(in_date_range(sales, "ss_sold_date_sk", start, end), required)


def totals_by(sales: DataFrame, key: str, measure: str, start: int, end: int,
              key_alias: str, value_alias: str) -> DataFrame:
    """Exact sum of `measure` per `key` over the qualifying rows."""
    rows = sales_in_range(sales, start, end, [key, measure]).select(
        F.col(key).alias(key_alias), F.col(measure).alias(value_alias))
    return sum_by(rows, key_alias, value_alias)


def store_net_paid_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """store_sk, net_paid (exact decimal) over the date range."""
    return totals_by(sales, "ss_store_sk", "ss_net_paid", start, end, "store_sk", "net_paid")


def item_quantity_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """item_sk, quantity (64-bit) over the date range."""
    return totals_by(sales, "ss_item_sk", "ss_quantity", start, end, "item_sk", "quantity")


def day_net_paid_inc_tax_totals(sales: DataFrame, start: int, end: int) -> DataFrame:
    """date_sk, net_paid_inc_tax (exact decimal) over the date range."""
    return totals_by(sales, "ss_sold_date_sk", "ss_net_paid_inc_tax", start, end,
                     "date_sk", "net_paid_inc_tax")


def floor_space_per_key(store_rows: DataFrame) -> DataFrame:
    """store_sk, floor_space: the greatest non-null floor space of each key."""
    rows = store_rows.select(F.col("s_store_sk").alias("store_sk"),
                             F.col("s_floor_space").alias("floor_space"))
    return one_per_key(rows, "store_sk", "floor_space")


def totals_beside_floor_space(sales: DataFrame, store_rows: DataFrame, start: int, end: int) -> DataFrame:
    """Every store key from either side with its total and floor space, 0 when missing."""
    return join_with_defaults(store_net_paid_totals(sales, start, end), floor_space_per_key(store_rows),
                              "store_sk", {"net_paid": F.lit(0).cast("decimal(17,2)"), "floor_space": 0})


def _double(df: DataFrame, *money: str) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in df.columns])


# -- query functions ---------------------------------------------------------------

def top_stores_by_net_paid_typed(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                 start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Stores by total net paid, ties collapsed to the greatest key as text."""
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    return _double(top_k_distinct_totals(totals, "store_sk", "net_paid", k), "net_paid")


def top_items_by_quantity_typed(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Items by total quantity, ties collapsed to the greatest key as text."""
    totals = item_quantity_totals(tables.store_sales(spark, tables_dir), start, end)
    return top_k_distinct_totals(totals, "item_sk", "quantity", k)


def top_days_by_net_paid_inc_tax_typed(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                       start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Sale days by total net paid including tax, ties collapsed."""
    totals = day_net_paid_inc_tax_totals(tables.store_sales(spark, tables_dir), start, end)
    return _double(top_k_distinct_totals(totals, "date_sk", "net_paid_inc_tax", k), "net_paid_inc_tax")


def top_stores_by_floor_space_typed(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                    start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Selling stores by floor space, then net paid, then key as text."""
    joined = totals_beside_floor_space(tables.store_sales(spark, tables_dir),
                                       tables.store(spark, tables_dir), start, end)
    order = [F.col("floor_space").desc(), F.col("net_paid").desc(), key_text("store_sk").asc()]
    top = having_positive(joined, "net_paid").orderBy(*order).limit(max(k, 0))
    return _double(top.select("store_sk", "net_paid", "floor_space"), "net_paid")


def top_stores_by_net_paid_keep_ties(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                     start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Stores by total net paid with equal totals kept, then key as text; rank from 1."""
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    ranked = with_position(totals, [F.col("net_paid").desc(), key_text("store_sk").asc()], k)
    return _double(ranked.select("rank", "store_sk", "net_paid"), "net_paid")


def top_items_by_quantity_keep_ties(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                    start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Items by total quantity with equal totals kept, then key as text; rank from 1."""
    totals = item_quantity_totals(tables.store_sales(spark, tables_dir), start, end)
    ranked = with_position(totals, [F.col("quantity").desc(), key_text("item_sk").asc()], k)
    return ranked.select("rank", "item_sk", "quantity")


def store_totals_with_floor_space(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                  end: int = DEFAULT_END) -> DataFrame:
    """Per store key from either table: total net paid and floor space, 0 when missing."""
    joined = totals_beside_floor_space(tables.store_sales(spark, tables_dir),
                                       tables.store(spark, tables_dir), start, end)
    return _double(joined.select("store_sk", "net_paid", "floor_space"), "net_paid")


def store_floor_space_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One floor space (the greatest) per store key."""
    return floor_space_per_key(tables.store(spark, tables_dir))


def net_paid_inc_tax_by_period(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                               end: int = DEFAULT_END) -> DataFrame:
    """Exact net paid including tax in each of the five sales periods.

    The period is computed before the shuffle, so at most five partial rows
    per task cross it.
    """
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_net_paid_inc_tax"])
    totals = rows.groupBy(period_of("ss_sold_date_sk").alias("period")).agg(
        F.sum("ss_net_paid_inc_tax").alias("net_paid_inc_tax"))
    return totals.select("period", period_label("period").alias("label"),
                         F.col("net_paid_inc_tax").cast("double"))


def net_paid_by_store_and_period(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                 end: int = DEFAULT_END) -> DataFrame:
    """Exact net paid and line count per store and sales period."""
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_store_sk", "ss_net_paid"])
    totals = rows.groupBy(F.col("ss_store_sk").alias("store_sk"),
                          period_of("ss_sold_date_sk").alias("period")).agg(
        F.sum("ss_net_paid").alias("net_paid"), F.count(F.lit(1)).alias("lines"))
    return _double(totals, "net_paid")


def tag_sales_and_stores(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                         end: int = DEFAULT_END) -> DataFrame:
    """Qualifying sales rows and store rows in one keyed stream, labelled by source."""
    sales = sales_in_range(tables.store_sales(spark, tables_dir), start, end,
                           ["ss_store_sk", "ss_net_paid"]).select(
        F.col("ss_store_sk").alias("store_sk"), F.col("ss_net_paid").cast("double").alias("net_paid"))
    stores = require_fields(tables.store(spark, tables_dir), ["s_store_sk", "s_floor_space"]).select(
        F.col("s_store_sk").alias("store_sk"), F.col("s_floor_space").alias("floor_space"))
    tagged = union_tagged({"Sales": sales, "Store": stores})
    return tagged.select("source", "store_sk", F.col("net_paid").cast("double"),
                         F.col("floor_space").cast("bigint"))


def top_items_by_quantity_per_period(spark: SparkSession, tables_dir: str, k: int = 5,
                                     start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Per sales period, the k items with the largest total quantity, then key as text; rank from 1.

    Equal totals keep separate rows.  The per-period limit runs partially in
    each task before the shuffle, so a period never gathers all its items.
    """
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_quantity"])
    totals = rows.groupBy(period_of("ss_sold_date_sk").alias("period"), F.col("ss_item_sk").alias("item_sk")).agg(
        F.sum("ss_quantity").cast("bigint").alias("quantity"))
    top = top_k_per_group(totals, "period", [F.col("quantity").desc(), key_text("item_sk").asc()], k)
    return top.select("period", "rank", "item_sk", "quantity")
