"""How long late files keep changing the totals of a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.constants import UNIX_EPOCH_DAY_KEY
from tillroll.functions.dates import load_day_key
from tillroll.functions.text import parse_integer, parse_money, with_fields
from tillroll.plans.quality import resent
from tillroll.sources import tables


def _date(day_key: Column) -> Column:
    """The date of a day key; null for keys beyond any date."""
    days = (day_key.cast("decimal(20,0)") - UNIX_EPOCH_DAY_KEY).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def settle_months(lines: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Per sale month its total on the first day of the next month, its final total, and when it settled.

    A month has settled on the first load day from which on its total stays within
    `tolerance_pct` percent of the final one.  Files sent again are left out.

    Lines are summed per month and load day; what follows has one row for each of those.
    """
    fresh = lines.join(resent(lines).select("file"), "file", "left_anti")
    texts = with_fields(fresh, {"_date": schemas.SALE_DATE, "_paid": schemas.NET_PAID}, ["loaded_at"])
    sold = texts.select(F.trunc(_date(parse_integer("_date")), "month").alias("sale_month"),
                        parse_money("_paid", T.DecimalType(28, 2)).alias("paid"),
                        _date(load_day_key("loaded_at")).alias("loaded_on"))
    days = sold.dropna().groupBy("sale_month", "loaded_on").agg(F.sum("paid").alias("paid"))

    month = Window.partitionBy("sale_month")
    upto = month.orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumn("known", F.sum("paid").over(upto)).withColumn("final", F.sum("paid").over(month))
    off = F.abs(F.col("known") - F.col("final")) * 100 > F.abs("final") * tolerance_pct
    last_off = F.max(F.when(off, F.col("loaded_on"))).over(month)
    in_time = F.col("loaded_on") <= F.add_months("sale_month", 1)
    return (known.withColumn("last_off", last_off).groupBy("sale_month").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("paid"))), F.lit(0)).cast("double").alias("first_net_paid"),
        F.sum("paid").cast("double").alias("net_paid"),
        F.min(F.when(F.col("last_off").isNull() | (F.col("loaded_on") > F.col("last_off")), F.col("loaded_on")))
        .alias("settled_on")))


def settling_of_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each month's net paid could be trusted."""
    return settle_months(tables.store_sales_text(spark, tables_dir))
