"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.itemsets import frequent_itemsets, ticket_items
from tillroll.operators.sketches import frequent_items
from tillroll.plans import estimates as E
from tillroll.plans import models as M
from tillroll.plans.time_series import daily_store_totals
from tillroll.sources import tables

START, END = 2451392, 2451894


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def in_range(spark, sf, *required):
    rows = tables.store_sales(spark, sf).where(F.col("ss_sold_date_sk").between(START, END))
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def test_distinct_customers_within_five_percent(spark, sf):
    exact = {r.ss_store_sk: r.n for r in in_range(spark, sf, "ss_store_sk", "ss_customer_sk")
             .groupBy("ss_store_sk").agg(F.count_distinct("ss_customer_sk").alias("n")).collect()}
    got = E.approx_distinct_customers_by_store(spark, sf).collect()
    assert {r.store_sk for r in got} == set(exact)
    for r in got:
        assert abs(r.customers_est - exact[r.store_sk]) <= 0.05 * exact[r.store_sk]


def test_median_ticket_value_rank(spark, sf):
    values = {}
    for r in (in_range(spark, sf, "ss_store_sk", "ss_net_paid").groupBy("ss_store_sk", "ss_ticket_number")
              .agg(F.sum("ss_net_paid").alias("v")).collect()):
        values.setdefault(r.ss_store_sk, []).append(float(r.v))
    for r in E.approx_median_ticket_value_by_store(spark, sf).collect():
        vals = sorted(values[r.store_sk])
        n = len(vals)
        assert r.tickets == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_est]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_percentile_ranks(spark, sf):
    vals = sorted(float(r.ss_net_paid) for r in in_range(spark, sf, "ss_net_paid").select("ss_net_paid").collect())
    n = len(vals)
    got = {r.p: r.value for r in E.approx_net_paid_percentiles(spark, sf).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n


def test_no_percentiles_without_rows(spark, sf):
    assert E.approx_net_paid_percentiles(spark, sf, start=2, end=1).collect() == []


def test_frequent_items_guarantee(spark, sf):
    sales = tables.store_sales(spark, sf)
    n = sales.count()
    exact = {r.ss_item_sk: r.c for r in sales.groupBy("ss_item_sk").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.item_sk: r.lines_est for r in E.approx_frequent_items(spark, sf).collect()}
    assert {i for i, c in exact.items() if c >= 0.005 * n} <= set(got)
    for item, est in got.items():
        assert exact[item] >= 0.8 * 0.005 * n
        assert abs(est - exact[item]) <= 0.001 * n


def test_misra_gries_on_a_tiny_capacity(spark):
    # made-up stream: item 1 on half the rows, item 2 on a quarter, the rest unique
    rows = [(1,)] * 500 + [(2,)] * 250 + [(1000 + i,) for i in range(250)]
    df = spark.createDataFrame(rows, "item long").repartition(4)
    got = {r.item: r["count"] for r in frequent_items(df, "item", share=0.2, error=0.05).collect()}
    assert set(got) == {1, 2}
    assert 500 - 0.05 * 1000 <= got[1] <= 500 and 250 - 0.05 * 1000 <= got[2] <= 250


def test_sampled_totals_scale_the_sample(spark, sf):
    a = {r.store_sk: r for r in E.sampled_store_totals(spark, sf, fraction=0.5, seed=1).collect()}
    b = {r.store_sk: r for r in E.sampled_store_totals(spark, sf, fraction=0.5, seed=2).collect()}
    exact = {r.ss_store_sk: (r.c, float(r.t)) for r in in_range(spark, sf, "ss_store_sk", "ss_net_paid")
             .groupBy("ss_store_sk").agg(F.count(F.lit(1)).alias("c"), F.sum("ss_net_paid").alias("t")).collect()}
    assert a.keys() <= exact.keys()
    assert any(a[s].sampled_lines != b[s].sampled_lines for s in a.keys() & b.keys())
    big = max(exact, key=lambda s: exact[s][0])
    assert abs(a[big].net_paid_est - exact[big][1]) <= 0.25 * abs(exact[big][1])


def test_regression_matches_numpy(spark, sf):
    totals = {r.ss_store_sk: float(r.t) for r in in_range(spark, sf, "ss_store_sk", "ss_net_paid")
              .groupBy("ss_store_sk").agg(F.sum("ss_net_paid").alias("t")).collect()}
    floors = {r.s_store_sk: r.f for r in tables.store(spark, sf).where("s_store_sk IS NOT NULL")
              .groupBy("s_store_sk").agg(F.max("s_floor_space").alias("f")).collect()}
    pts = [(floors[k], y) for k, y in totals.items() if floors.get(k) and floors[k] > 0 and y > 0]
    x, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - slope * x - intercept) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = E.floor_space_regression(spark, sf).first()
    assert got.n == len(pts)
    assert got.slope == pytest.approx(slope, rel=1e-6) and got.intercept == pytest.approx(intercept, rel=1e-6)
    assert got.r2 == pytest.approx(r2, rel=1e-6)


def brute_force_itemsets(baskets, m):
    found = {}
    size = 1
    while True:
        counts = {}
        for items in baskets:
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
        level = {c: n for c, n in counts.items() if n >= m}
        if not level:
            return found
        found.update(level)
        size += 1


def test_itemsets_match_brute_force_on_made_up_baskets(spark):
    # made-up baskets with nested frequent sets and a repeated line
    baskets = [[1, 2, 3], [1, 2, 3, 4], [1, 2], [2, 3], [1, 2, 3], [5], [1, 2, 3, 5], [2, 3, 4]]
    rows = [(t, i) for t, items in enumerate(baskets) for i in items] + [(0, 1)]
    sales = spark.createDataFrame(rows, "ss_ticket_number long, ss_item_sk long")
    got = {tuple(r["items"]): r.tickets for r in frequent_itemsets(ticket_items(sales), 0.3).collect()}
    m = max(2, math.ceil(0.3 * len(baskets)))
    assert got == brute_force_itemsets([set(b) for b in baskets], m)


def test_itemsets_match_brute_force_on_tables(spark, data_root):
    sf = f"{data_root}/sf0.001"
    sales = tables.store_sales(spark, sf)
    baskets = {}
    for r in sales.select("ss_ticket_number", "ss_item_sk").collect():
        baskets.setdefault(r.ss_ticket_number, set()).add(r.ss_item_sk)
    m = max(2, math.ceil(0.02 * len(baskets)))
    got = {tuple(r["items"]): r.tickets for r in frequent_itemsets(ticket_items(sales), 0.02).collect()}
    assert got == brute_force_itemsets(list(baskets.values()), m)


def test_clusters_cover_every_selling_store(spark, sf):
    got = M.store_clusters_by_weekly_profile(spark, sf, clusters=3).collect()
    assert len({r.cluster for r in got}) == 3
    assert len({r.store_sk for r in got}) == len(got)
    for r in got:
        assert sum(r.profile) == pytest.approx(1.0)


def test_forecast_beats_the_overall_mean_on_held_out_weeks(spark, sf):
    daily = daily_store_totals(tables.store_sales(spark, sf))
    last = daily.agg(F.max("date_sk")).first()[0]
    cut = last - 56
    history = daily.where(F.col("date_sk") <= cut)
    truth = {(r.store_sk, r.date_sk): float(r.net_paid) for r in daily.where(F.col("date_sk") > cut).collect()}
    forecast = M.forecast_daily(history, horizon=56, weeks=8).collect()
    means = {r.store_sk: float(r.m) for r in history.groupBy("store_sk")
             .agg((F.sum("net_paid") / (F.max("date_sk") - F.min("date_sk") + 1)).alias("m")).collect()}
    model_err = naive_err = 0.0
    for r in forecast:
        actual = truth.get((r.store_sk, r.date_sk), 0.0)
        model_err += abs(r.forecast - actual)
        naive_err += abs(means[r.store_sk] - actual)
    assert model_err < naive_err
