"""Ranks over many range partitions, empty ranges, extreme dates and short histories."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.numbering import number_within, rank_within
from tillroll.plans.load_merge import merge_load_days, saved_totals
from tillroll.plans.models import forecast_daily
from tillroll.plans.quality import late_lines
from tillroll.plans.saved_ranking import daily_totals_split_by_period


@pytest.fixture
def bare_plans(spark):
    """No partition coalescing and no reuse of exchanges."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.exchange.reuse": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_every_row_keeps_its_rank_when_bounds_are_sampled(spark, bare_plans):
    rows = spark.range(300_000).select((F.col("id") % 7).alias("g"), "id", F.xxhash64("id").alias("v")).repartition(5)
    expected = rows.withColumn("plain", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    joined = rank_within(rows, "g", "v").join(expected.select("id", "plain"), "id")
    assert joined.agg(F.count("*"), F.count_if(F.col("rank") != F.col("plain"))).first() == (300_000, 0)


def test_line_numbers_do_not_need_a_reused_exchange(spark, bare_plans):
    rows = spark.range(200_000).select((F.col("id") % 3).cast("string").alias("file"), "id").repartition(5)
    numbered = number_within(rows, "file", "id")
    assert numbered.agg(F.count("*"), F.count_if(F.col("line_no") != F.floor(F.col("id") / 3))).first() == (200_000, 0)


def test_an_empty_date_range_gives_no_periods(spark, data_root):
    empty = daily_totals_split_by_period(spark, f"{data_root}/sf0.001", start=10, end=5)
    assert empty.columns == ["date_sk", "net_paid_inc_tax", "period"] and empty.count() == 0


def _sales_lines(spark, dates):
    """Made-up sales lines of store 4 that pay 1.00 each."""
    arrived = datetime.datetime(2000, 1, 5)
    lines = [("f", i, arrived, "|".join([str(d), *[""] * 6, "4", *[""] * 12, "1.00", "", ""])) for i, d in enumerate(dates)]
    return spark.createDataFrame(lines, "file string, pos bigint, loaded_at timestamp, line string")


def test_extreme_sale_dates_neither_stop_the_merge_nor_the_late_lines(spark, scratch):
    dates = [2451545, 24514000000, -(2 ** 63), 2 ** 63 - 1]
    lines = _sales_lines(spark, dates)
    assert merge_load_days(spark, lines, scratch + "/state") == 1
    assert sorted(r.date_sk for r in saved_totals(spark, scratch + "/state").collect()) == sorted(dates)
    assert {r.date_sk: r.days_late for r in late_lines(lines, 2).collect()} == {2451545: 4, -(2 ** 63): None}


def test_a_new_store_is_forecast_from_the_weeks_it_has(spark):
    days = [(1, d, 100.0) for d in range(2451545, 2451545 + 14)] + [(2, d, 10.0) for d in range(2451545 - 70, 2451545 + 14)]
    forecast = forecast_daily(spark.createDataFrame(days, "store_sk long, date_sk long, net_paid double"), horizon=7)
    assert {(r.store_sk, r.forecast) for r in forecast.collect()} == {(1, 100.0), (2, 10.0)}
    assert forecast.agg(F.min("date_sk")).first()[0] == 2451545 + 14
