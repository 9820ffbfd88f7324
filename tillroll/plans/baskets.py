"""Tickets (baskets): summaries, sizes and the items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_K
from tillroll.operators.itemsets import frequent_itemsets, frequent_pairs, ticket_items
from tillroll.sources import tables


def ticket_summary(sales: DataFrame) -> DataFrame:
    """One row per ticket: store, date, rows, distinct items, quantity and net paid."""
    return sales.groupBy(F.col("ss_ticket_number").alias("ticket_number")).agg(
        F.max("ss_store_sk").alias("store_sk"),
        F.max("ss_sold_date_sk").alias("date_sk"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ss_item_sk").alias("items"),
        F.sum("ss_quantity").cast("bigint").alias("quantity"),
        F.sum("ss_net_paid").cast("double").alias("net_paid"))


def ticket_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per sales ticket over the whole table."""
    return ticket_summary(tables.store_sales(spark, tables_dir))


def top_tickets_by_net_paid(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k tickets with the largest total net paid, then ticket number ascending."""
    sales = tables.store_sales(spark, tables_dir)
    totals = sales.groupBy(F.col("ss_ticket_number").alias("ticket_number")).agg(
        F.max("ss_store_sk").alias("store_sk"), F.sum("ss_net_paid").alias("net_paid"))
    top = (totals.where(F.col("net_paid").isNotNull())
           .orderBy(F.col("net_paid").desc(), F.col("ticket_number").asc()).limit(max(k, 0)))
    return top.select("ticket_number", "store_sk", F.col("net_paid").cast("double"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, how many tickets have each number of distinct items."""
    sales = tables.store_sales(spark, tables_dir)
    per_ticket = sales.groupBy("ss_ticket_number").agg(
        F.max("ss_store_sk").alias("store_sk"), F.count_distinct("ss_item_sk").alias("items"))
    return (per_ticket.where(F.col("store_sk").isNotNull())
            .groupBy("store_sk", F.col("items").cast("bigint").alias("items"))
            .agg(F.count(F.lit(1)).alias("tickets")))


def frequent_item_pairs(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of items found together on at least max(2, ceil(min_share x tickets)) tickets."""
    return frequent_pairs(ticket_items(tables.store_sales(spark, tables_dir)), min_share)


def frequent_item_sets(spark: SparkSession, tables_dir: str, min_share: float = 0.002) -> DataFrame:
    """Every item set, of any size, on at least max(2, ceil(min_share x tickets)) tickets."""
    return frequent_itemsets(ticket_items(tables.store_sales(spark, tables_dir)), min_share)
