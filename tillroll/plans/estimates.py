"""Approximate answers with stated error bounds, sampling and a regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_START
from tillroll.operators.sketches import frequent_items
from tillroll.plans.typed_reports import floor_space_per_key, sales_in_range, store_net_paid_totals
from tillroll.sources import tables

# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                       end: int = DEFAULT_END, lg_k: int = 14) -> DataFrame:
    """Per store, a HyperLogLog estimate of distinct customers, beside the exact row count.

    The sketch (2^lg_k buckets, about 1.04 / sqrt(2^lg_k) relative error, 0.8%
    at the default) keeps exact coupons while a store has few customers, so
    small stores are counted without bucket collisions.  Sketches are
    mergeable partial aggregates: each task sends one small sketch per store.
    """
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_store_sk", "ss_customer_sk"])
    per_store = rows.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.hll_sketch_agg("ss_customer_sk", lg_k).alias("_sketch"), F.count(F.lit(1)).alias("rows"))
    return per_store.select("store_sk", F.hll_sketch_estimate("_sketch").cast("double").alias("customers_est"),
                            "rows")


def approx_median_ticket_value_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                        end: int = DEFAULT_END) -> DataFrame:
    """Per store, the exact ticket count and an approximate median ticket value."""
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_store_sk", "ss_net_paid"])
    tickets = rows.groupBy("ss_store_sk", "ss_ticket_number").agg(F.sum("ss_net_paid").alias("value"))
    return tickets.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_est"))


def approx_net_paid_percentiles(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                end: int = DEFAULT_END, percentiles: tuple = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of line net paid; one row per p, none without rows."""
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_net_paid"])
    sketch = rows.agg(F.percentile_approx("ss_net_paid", list(percentiles), QUANTILE_ACCURACY).alias("v"))
    pairs = sketch.select(F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("p"),
                                       F.col("v").alias("value")).alias("pv"))
    return (pairs.select(F.explode_outer("pv").alias("pv"))
            .select(F.col("pv.p").alias("p"), F.col("pv.value").cast("double").alias("value"))
            .where(F.col("value").isNotNull()))


def approx_frequent_items(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Items on at least `share` of all sales lines, with counts within 0.0005 x lines."""
    found = frequent_items(tables.store_sales(spark, tables_dir), "ss_item_sk", share)
    return found.select(F.col("ss_item_sk").alias("item_sk"), F.col("count").alias("lines_est"))


def sampled_store_totals(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                         end: int = DEFAULT_END, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-store net paid estimated from a Bernoulli sample of the qualifying lines."""
    rows = sales_in_range(tables.store_sales(spark, tables_dir), start, end, ["ss_store_sk", "ss_net_paid"])
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    out = sample.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("sampled_lines"), F.sum("ss_net_paid").alias("_sum"))
    return out.select("store_sk", "sampled_lines",
                      (F.col("_sum").cast("double") / F.lit(fraction)).alias("net_paid_est"))


def floor_space_regression(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                           end: int = DEFAULT_END) -> DataFrame:
    """Least-squares line of store net paid against floor space: n, slope, intercept, r2."""
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    floors = floor_space_per_key(tables.store(spark, tables_dir))
    points = (totals.join(floors, "store_sk")
              .where((F.col("floor_space") > 0) & (F.col("net_paid") > 0))
              .select(F.col("floor_space").cast("double").alias("x"), F.col("net_paid").cast("double").alias("y")))
    fit = points.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                     F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"),
                     F.var_pop("x").alias("_vx"))
    defined = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return fit.select(F.col("n").cast("bigint"), *[F.when(defined, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")])
