"""Why a store's net paid changed between two periods: units, prices or the mix of items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.filters import require_fields
from tillroll.sources import tables

#: First and last date key of the calendar years 1999 and 2000.
YEAR_1999 = (2451180, 2451544)
YEAR_2000 = (2451545, 2451910)


def explain_change(sales: DataFrame, before: tuple[int, int], after: tuple[int, int]) -> DataFrame:
    """Each store's net paid in both periods and the change split into three effects that add up to it.

    Volume: more or fewer units at the earlier average price.  Price: items sold in both periods,
    at today's against the earlier price.  Mix: the rest, from which items were sold.  The
    effects are null where a period has no units to compare.

    Sums are taken per store and item, then per store; a store with very many lines is
    summed in part by every task.
    """
    day = F.col("ss_sold_date_sk")
    used = require_fields(sales, ["ss_store_sk", "ss_quantity", "ss_net_paid"]).where(
        day.between(*before) | day.between(*after))

    def summed(column: str, period: tuple[int, int], name: str):
        return F.coalesce(F.sum(F.when(day.between(*period), F.col(column))), F.lit(0)).alias(name)

    items = used.groupBy(F.col("ss_store_sk").alias("store_sk"), "ss_item_sk").agg(
        summed("ss_net_paid", before, "v1"), summed("ss_net_paid", after, "v2"),
        summed("ss_quantity", before, "q1"), summed("ss_quantity", after, "q2"))
    at_old_price = F.col("q2") * F.col("v1").cast("double") / F.nullif(F.col("q1"), F.lit(0))
    price = F.when((F.col("q1") > 0) & (F.col("q2") > 0), F.col("v2").cast("double") - at_old_price)
    stores = items.groupBy("store_sk").agg(
        F.sum("v1").cast("double").alias("net_paid_before"), F.sum("v2").cast("double").alias("net_paid_after"),
        F.sum("v2").alias("_v2"), F.sum("v1").alias("_v1"), F.sum("q1").alias("_q1"), F.sum("q2").alias("_q2"),
        F.coalesce(F.sum(price), F.lit(0.0)).alias("_price"))
    comparable = (F.col("_q1") > 0) & (F.col("_q2") > 0)
    volume = (F.col("_q2") - F.col("_q1")) * F.col("net_paid_before") / F.nullif(F.col("_q1"), F.lit(0))
    change = (F.col("_v2") - F.col("_v1")).cast("double")
    return (stores.withColumn("volume_effect", F.when(comparable, volume))
            .withColumn("price_effect", F.when(comparable, F.col("_price")))
            .select("store_sk", "net_paid_before", "net_paid_after", "volume_effect", "price_effect",
                    (change - F.col("volume_effect") - F.col("price_effect")).alias("mix_effect")))


def explain_net_paid_change_by_store(spark: SparkSession, tables_dir: str, before: tuple[int, int] = YEAR_1999,
                                     after: tuple[int, int] = YEAR_2000) -> DataFrame:
    """What moved each store's net paid from one year to the next."""
    return explain_change(tables.store_sales(spark, tables_dir), before, after)
