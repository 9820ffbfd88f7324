"""Plan checks: filters reach the scan, sums are partial before the shuffle,
rankings take k rows per task, and nothing but the sketch runs in Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import numbering
from tillroll.plans import line_reports, quality, store_metrics, time_series, typed_reports
from tillroll.session import saved


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_typed_report_pushes_the_range_and_prunes_columns(spark, sf):
    df = typed_reports.top_stores_by_net_paid_typed(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ss_sold_date_sk), GreaterThanOrEqual(ss_sold_date_sk,2451392)" in text
    assert "ReadSchema: struct<ss_sold_date_sk:bigint,ss_store_sk:bigint,ss_net_paid:decimal(7,2)>" in text


@pytest.mark.parametrize("query", [typed_reports.top_stores_by_net_paid_typed, line_reports.top_items_by_quantity,
                                   typed_reports.top_stores_by_floor_space_typed])
def test_rankings_aggregate_partially_and_take_ordered(spark, sf, query):
    text = plan(query(spark, sf))
    assert "partial_sum" in text
    assert "TakeOrderedAndProject" in text


def test_floor_space_join_becomes_left_outer(spark, sf):
    text = plan(typed_reports.top_stores_by_floor_space_typed(spark, sf))
    assert "FullOuter" not in text and "LeftOuter" in text


def test_per_store_top_k_limits_before_the_shuffle(spark, sf):
    df = store_metrics.top_items_per_store(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("query", [line_reports.top_stores_by_net_paid, quality.key_spelling_variants,
                                   time_series.moving_average_net_paid_by_store,
                                   store_metrics.store_share_of_net_paid])
def test_no_python_in_the_plan(spark, sf, query):
    text = plan(query(spark, sf))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_grand_total_is_a_subquery_not_a_join(spark, sf):
    text = plan(store_metrics.store_share_of_net_paid(spark, sf))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Subquery" in text


def test_one_group_is_ranked_in_many_slices(spark, monkeypatch):
    slices = []
    monkeypatch.setattr(numbering, "saved", lambda df, name: slices.append(saved(df, name)) or slices[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(400).select(F.lit("one").alias("state"), (F.col("id") % 100).alias("total"))
        ranked = {(r.total, r["rank"]) for r in numbering.rank_within(rows, "state", "total").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranked == {(t, 4 * (99 - t) + 1) for t in range(100)}
    assert slices[0].select("_part").distinct().count() > 1


def test_state_ranking_windows_are_per_partition_slice(spark, sf):
    df = store_metrics.rank_stores_within_state(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [rank(" in line]
    assert windows and all("_part" in line for line in windows)
