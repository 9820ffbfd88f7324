"""Refunds checked against what their customers had bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.filters import require_fields
from tillroll.session import saved
from tillroll.sources import tables

BUYER_ITEM = ["customer_sk", "item_sk"]


def cover_refunds(sales: DataFrame) -> DataFrame:
    """One row per refund with `covered_units`: how many of its units the customer still had from purchases.

    Purchases of a day come before its refunds, and refunds follow by ticket number; a unit
    bought is refunded once at most.  Unknown customers or dates leave `covered_units` null.

    Units are summed per customer, item and day first, so the running balance passes over one row
    a day, however many lines there are.  With S the running sum of units bought less units
    refunded, the balance that never falls below zero is S less its lowest value so far (or zero).
    Refunds of one day then share what was there.  Customers' items without refunds are left out early.
    """
    lines = (sales.where("ss_quantity <> 0").select(
        F.col("ss_ticket_number").alias("ticket_number"), F.col("ss_item_sk").alias("item_sk"),
        F.col("ss_customer_sk").alias("customer_sk"), F.col("ss_sold_date_sk").alias("date_sk"),
        F.col("ss_store_sk").alias("store_sk"), F.col("ss_quantity").cast("bigint").alias("units")))
    once = ["ticket_number", "item_sk"]
    refunds = saved(lines.where("units < 0").dropDuplicates(once).withColumn("refunded_units", -F.col("units"))
                    .drop("units"), "refunds")
    known = require_fields(refunds, ["customer_sk", "date_sk"])
    bought = (require_fields(lines.where("units > 0"), ["customer_sk", "date_sk"])
              .join(known.select(*BUYER_ITEM).distinct(), BUYER_ITEM, "left_semi").dropDuplicates(once))

    changes = bought.select(*BUYER_ITEM, "date_sk", F.col("units").alias("bought"), F.lit(0).alias("refunded")).union(
        known.select(*BUYER_ITEM, "date_sk", F.lit(0), "refunded_units"))
    days = changes.groupBy(*BUYER_ITEM, "date_sk").agg(F.sum("bought").alias("bought"),
                                                       F.sum("refunded").alias("refunded"))
    so_far = Window.partitionBy(*BUYER_ITEM).orderBy("date_sk")
    upto = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(upto))
    days = (days.withColumn("_sum", F.sum(F.col("bought") - F.col("refunded")).over(upto))
            .withColumn("_left", balance)
            .withColumn("_there", F.coalesce(F.lag("_left").over(so_far), F.lit(0)) + F.col("bought")))

    same_day = (Window.partitionBy(*BUYER_ITEM, "date_sk").orderBy("ticket_number")
                .rowsBetween(Window.unboundedPreceding, -1))
    taken_before = F.coalesce(F.sum("refunded_units").over(same_day), F.lit(0))
    covered = (known.withColumn("_before", taken_before)
               .join(days.where("refunded > 0").select(*BUYER_ITEM, "date_sk", "_there"), [*BUYER_ITEM, "date_sk"])
               .withColumn("covered_units", F.greatest(F.lit(0), F.least("refunded_units",
                                                                        F.col("_there") - F.col("_before")))))
    unknown = refunds.where("customer_sk is null or date_sk is null").withColumn(
        "covered_units", F.lit(None).cast("bigint"))
    columns = ["ticket_number", "item_sk", "customer_sk", "date_sk", "store_sk", "refunded_units", "covered_units"]
    return covered.select(*columns).union(unknown.select(*columns))


def match_refunds_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund line with the units that earlier purchases explain."""
    return cover_refunds(tables.store_sales(spark, tables_dir))
