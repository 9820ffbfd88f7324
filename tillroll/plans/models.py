"""Fitted models over store sales: weekly-profile clusters and daily forecasts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_START
from tillroll.functions.dates import date_of_key, iso_weekday
from tillroll.plans.time_series import daily_store_totals
from tillroll.plans.typed_reports import sales_in_range
from tillroll.sources import tables


def weekly_profiles(sales: DataFrame, store_rows: DataFrame, start: int, end: int) -> DataFrame:
    """store_sk, net_paid, profile: each known store's share of net paid per weekday (Mon..Sun).

    Only stores with a row in the store table and a positive total take part.
    """
    rows = sales_in_range(sales, start, end, ["ss_store_sk", "ss_net_paid"])
    daily = daily_store_totals(rows)
    known = store_rows.select(F.col("s_store_sk").alias("store_sk")).where(F.col("store_sk").isNotNull()).distinct()
    by_weekday = (daily.join(known, "store_sk", "left_semi")
                  .withColumn("weekday", iso_weekday(date_of_key("date_sk")))
                  .groupBy("store_sk").pivot("weekday", list(range(1, 8))).agg(F.sum("net_paid")))
    days = [F.coalesce(F.col(str(d)), F.lit(0)).cast("double") for d in range(1, 8)]
    total = sum(days[1:], days[0])
    profiles = by_weekday.select("store_sk", total.alias("net_paid"), F.array(*days).alias("_days"))
    return (profiles.where(F.col("net_paid") > 0)
            .select("store_sk", "net_paid",
                    F.transform("_days", lambda v: v / F.col("net_paid")).alias("profile")))


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """k-means (MLlib, distributed) over the profile vectors: adds `cluster`."""
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("store_sk", F.col("cluster").cast("int"), "net_paid", "profile")


def store_clusters_by_weekly_profile(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                     end: int = DEFAULT_END, clusters: int = 4, seed: int = 7) -> DataFrame:
    """Stores grouped into `clusters` clusters by the shape of their weekday sales.

    Columns: store_sk, cluster, net_paid (total in range), profile (seven
    weekday shares, Monday first, summing to 1).
    """
    profiles = weekly_profiles(tables.store_sales(spark, tables_dir), tables.store(spark, tables_dir),
                               start, end)
    return cluster_profiles(profiles, clusters, seed)


def forecast_daily(daily: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast of each store's daily net paid for the `horizon` days after the last day of all sales.

    The model is a weekday-seasonal mean: the forecast for a day is the store's mean net
    paid on that weekday over the last `weeks` weeks (days without sales counting as 0),
    or over as many of them as have passed since its first sale.  A store without sales
    in that time has no forecast.  Everything is a keyed aggregate or a bounded per-store
    explode, so stores are forecast in parallel.

    `daily` holds store_sk, date_sk, net_paid.  Columns: store_sk, date_sk,
    weekday, forecast.
    """
    last = daily.select(F.max("date_sk")).scalar()
    dated = daily.withColumn("_last", last)
    began = dated.groupBy("store_sk").agg(F.min("date_sk").alias("_first"))
    recent = (dated.where(F.col("date_sk") > F.col("_last") - F.lit(weeks * 7))
              .withColumn("weekday", iso_weekday(date_of_key("date_sk"))))
    per_weekday = (recent.groupBy("store_sk", "_last", "weekday").agg(F.sum(F.col("net_paid").cast("double")).alias("_sum"))
                   .join(began, "store_sk"))
    passed = F.least(F.lit(weeks), F.ceil((F.col("_last") - F.col("_first") + 1) / 7)).cast("double")
    # At most seven (weekday, total) pairs per store.
    profiles = per_weekday.groupBy("store_sk", "_last", passed.alias("_weeks")).agg(
        F.collect_list(F.struct("weekday", "_sum")).alias("_days"))
    future = profiles.select("store_sk", "_last", "_weeks", "_days",
                             F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"))
    future = future.withColumn("date_sk", F.col("_last") + F.col("_ahead")).withColumn(
        "weekday", iso_weekday(date_of_key("date_sk")))
    total = F.aggregate(F.filter("_days", lambda e: e["weekday"] == F.col("weekday")),
                        F.lit(0.0), lambda acc, e: acc + e["_sum"])
    return future.select("store_sk", "date_sk", "weekday", (total / F.col("_weeks")).alias("forecast"))


def forecast_daily_net_paid_by_store(spark: SparkSession, tables_dir: str, horizon: int = 28,
                                     weeks: int = 8) -> DataFrame:
    """Each store's forecast daily net paid for the `horizon` days after the last day of sales."""
    return forecast_daily(daily_store_totals(tables.store_sales(spark, tables_dir)), horizon, weeks)
