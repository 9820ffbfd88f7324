"""Daily, monthly and yearly series of net paid per store.

Sales are first summed per (store, day); every window below then runs over
those daily rows, partitioned by store, so a window group holds at most one
row per calendar day of one store, however many lines the store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_START
from tillroll.functions.dates import date_of_key, iso_weekday
from tillroll.plans.typed_reports import sales_in_range
from tillroll.sources import tables


def daily_store_totals(sales: DataFrame, with_lines: bool = False) -> DataFrame:
    """store_sk, date_sk, net_paid (exact) [, lines] over rows with all three present."""
    rows = _dated_store_rows(sales)
    aggs = [F.sum("ss_net_paid").alias("net_paid")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return rows.groupBy(F.col("ss_store_sk").alias("store_sk"),
                        F.col("ss_sold_date_sk").alias("date_sk")).agg(*aggs)


def _dated_store_rows(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("ss_sold_date_sk").isNotNull() & F.col("ss_store_sk").isNotNull()
                       & F.col("ss_net_paid").isNotNull())


def _range_daily(spark, tables_dir, start, end):
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_store_sk", "ss_net_paid"])
    return daily_store_totals(rows)


def daily_net_paid_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net paid and line count per store and sale date, over the whole table."""
    daily = daily_store_totals(tables.store_sales(spark, tables_dir), with_lines=True)
    return daily.select("store_sk", "date_sk", F.col("net_paid").cast("double"), "lines")


def monthly_net_paid_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net paid per store and calendar month, over the whole table."""
    rows = _dated_store_rows(tables.store_sales(spark, tables_dir))
    date = date_of_key("ss_sold_date_sk")
    out = rows.groupBy(F.col("ss_store_sk").alias("store_sk"), F.year(date).alias("year"),
                       F.month(date).alias("month")).agg(F.sum("ss_net_paid").alias("net_paid"))
    return out.select("store_sk", F.col("year").cast("int"), F.col("month").cast("int"),
                      F.col("net_paid").cast("double"))


def net_paid_by_weekday(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> DataFrame:
    """Net paid by day of the week (1 Monday to 7 Sunday) across all stores.

    Summed per date first, so the weekday of each date is computed once.
    """
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_net_paid"])
    per_day = rows.groupBy(F.col("ss_sold_date_sk").alias("date_sk")).agg(F.sum("ss_net_paid").alias("net_paid"))
    out = per_day.groupBy(iso_weekday(date_of_key("date_sk")).alias("weekday")).agg(
        F.sum("net_paid").alias("net_paid"))
    return out.select("weekday", F.col("net_paid").cast("double"))


def running_net_paid_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                              end: int = DEFAULT_END) -> DataFrame:
    """Per store and date: that day's net paid and the running total from start."""
    daily = _range_daily(spark, tables_dir, start, end)
    upto = Window.partitionBy("store_sk").orderBy("date_sk").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("store_sk", "date_sk", F.col("net_paid").cast("double"),
                        F.sum("net_paid").over(upto).cast("double").alias("running_net_paid"))


def moving_average_net_paid_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                     end: int = DEFAULT_END, days: int = 7) -> DataFrame:
    """Trailing `days`-day average of daily net paid per store, empty days counting as zero.

    Each store gets one row per date from its first to its last date with
    sales; a date's average covers it and the days-1 dates before it that are
    not before `start`.
    """
    daily = _range_daily(spark, tables_dir, start, end)
    # Each day with sales emits itself and the empty days up to the store's next
    # day with sales; both windows share one partitioning by store.
    by_date = Window.partitionBy("store_sk").orderBy("date_sk")
    spans = daily.withColumn("_next", F.coalesce(F.lead("date_sk").over(by_date), F.col("date_sk") + 1))
    dense = spans.select("store_sk", F.explode(F.sequence("date_sk", F.col("_next") - 1)).alias("_day"),
                         "date_sk", "net_paid")
    dense = dense.select("store_sk", F.col("_day").alias("date_sk"),
                         F.when(F.col("_day") == F.col("date_sk"), F.col("net_paid"))
                         .otherwise(F.lit(0).cast("decimal(17,2)")).alias("net_paid"))
    trailing = by_date.rangeBetween(-(days - 1), 0)
    covered = F.least(F.lit(days), F.col("date_sk") - F.lit(start) + F.lit(1))
    return dense.select("store_sk", "date_sk", F.col("net_paid").cast("double"),
                        (F.sum("net_paid").over(trailing).cast("double") / covered).alias("avg_7d"))


def year_over_year_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year net paid per store beside the previous year's and the relative change."""
    rows = _dated_store_rows(tables.store_sales(spark, tables_dir))
    yearly = rows.groupBy(F.col("ss_store_sk").alias("store_sk"),
                          F.year(date_of_key("ss_sold_date_sk")).cast("int").alias("year")).agg(
        F.sum("ss_net_paid").alias("net_paid"))
    by_year = Window.partitionBy("store_sk").orderBy("year")
    prior = F.lag(F.struct("year", "net_paid")).over(by_year)
    joined = yearly.withColumn("_prior", prior).withColumn(
        "prev_net_paid", F.when(F.col("_prior.year") == F.col("year") - 1, F.col("_prior.net_paid")))
    change = F.when(F.col("prev_net_paid") != 0,
                    (F.col("net_paid") - F.col("prev_net_paid")).cast("double")
                    / F.col("prev_net_paid").cast("double"))
    return joined.select("store_sk", "year", F.col("net_paid").cast("double"),
                         F.col("prev_net_paid").cast("double"), change.alias("change"))


def store_anomaly_days(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                       end: int = DEFAULT_END, sigmas: float = 3.0) -> DataFrame:
    """Store days whose net paid exceeds the store's daily mean by `sigmas` standard deviations."""
    daily = _range_daily(spark, tables_dir, start, end)
    store = Window.partitionBy("store_sk")
    stats = daily.select("store_sk", "date_sk", F.col("net_paid").cast("double").alias("net_paid"),
                         F.avg(F.col("net_paid").cast("double")).over(store).alias("mean"),
                         F.stddev_pop(F.col("net_paid").cast("double")).over(store).alias("stddev"),
                         F.count(F.lit(1)).over(store).alias("_days"))
    return stats.where((F.col("_days") > 1) & (F.col("stddev") > 0)
                       & (F.col("net_paid") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))).drop("_days")
