"""Items and customers sorted into classes by their place among all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_START, UNIX_EPOCH_DAY_KEY
from tillroll.operators.filters import in_date_range
from tillroll.operators.numbering import sum_below
from tillroll.session import saved
from tillroll.sources import tables

SCORES = 5


def classify_by_revenue(sales: DataFrame, cut_a: float, cut_b: float) -> DataFrame:
    """item_sk, net_paid, share_before and class of every item with a net paid.

    `share_before` is what better-selling items bring in, as a share of all positive
    totals.  Below `cut_a` an item is in class A, below `cut_b` in B, else in C.
    """
    items = saved(sales.where("ss_net_paid is not null").groupBy(F.col("ss_item_sk").alias("item_sk"))
                  .agg(F.sum("ss_net_paid").alias("total")), "item-totals")
    amounts = (items.groupBy((-F.col("total")).alias("lower"))  # equal totals share a class
               .agg(F.sum(F.greatest("total", F.lit(0))).cast("decimal(38,2)").alias("amount")))
    better = sum_below(amounts, "lower", "amount", "above").select("lower", "above")
    everything = items.agg(F.sum(F.greatest("total", F.lit(0))).alias("x")).first().x or 0
    share = F.col("above").cast("double") / F.lit(float(everything)) if everything else F.lit(1.0)
    placed = items.join(better, -F.col("total") == F.col("lower")).withColumn("share_before", share)
    return placed.select("item_sk", F.col("total").cast("double").alias("net_paid"), "share_before",
                         F.when(F.col("share_before") < cut_a, "A").when(F.col("share_before") < cut_b, "B")
                         .otherwise("C").alias("class"))


def items_by_revenue_class(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                           cut_a: float = 0.8, cut_b: float = 0.95) -> DataFrame:
    """Items in classes A, B and C by how much of all net paid they bring in."""
    sales = in_date_range(tables.store_sales(spark, tables_dir), "ss_sold_date_sk", start, end)
    return classify_by_revenue(sales, cut_a, cut_b)


def _score(customers: DataFrame, value: str, n: int, name: str) -> DataFrame:
    """`customers` with a score from 1 to 5 by how many have a smaller `value`."""
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    worse = sum_below(counts, value, "_n", "_worse")
    score = F.floor(SCORES * F.col("_worse") / max(n, 1)) + 1
    return customers.join(worse.select(value, score.cast("int").alias(name)), value)


def customer_rfm_segments(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
                          ) -> DataFrame:
    """Scores for how recently, how often and for how much each customer bought; equal values share a score."""
    sales = in_date_range(tables.store_sales(spark, tables_dir), "ss_sold_date_sk", start, end)
    by_customer = sales.where("ss_customer_sk is not null").groupBy(F.col("ss_customer_sk").alias("customer_sk"))
    customers = saved(by_customer.agg(
        F.max("ss_sold_date_sk").alias("latest"), F.count_distinct("ss_ticket_number").alias("visits"),
        F.coalesce(F.sum("ss_net_paid"), F.lit(0)).alias("paid")), "customer-totals")
    n = customers.count()
    for value, name in (("latest", "r_score"), ("visits", "f_score"), ("paid", "m_score")):
        customers = _score(customers, value, n, name)
    recency = (F.lit(end) - F.col("latest")).cast("bigint")
    return customers.select("customer_sk", recency.alias("recency_days"), "visits", F.col("paid").cast("double").alias("net_paid"), "r_score", "f_score", "m_score")


def _month(date_key: str) -> Column:
    """Months since the year 0."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), (F.col(date_key) - UNIX_EPOCH_DAY_KEY).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the customers who first bought in a month buys again in each later one."""
    sales = tables.store_sales(spark, tables_dir).where("ss_customer_sk is not null and ss_sold_date_sk is not null")
    months = sales.groupBy("ss_customer_sk").agg(F.collect_set(_month("ss_sold_date_sk")).alias("months"))
    first = F.array_min("months")
    active = (months.select(first.alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = months.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("cohort_customers"))
    cohort = F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return active.join(sizes, "first").select(
        cohort.alias("cohort_month"), "months_later", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("share"))
