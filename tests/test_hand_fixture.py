"""Hand-built lines with ties, bounds, nulls, orphans and bad input; order is asserted.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import key_text, with_position
from tillroll.plans import line_reports as L
from tillroll.plans.ingest import type_sales_lines
from tillroll.plans.quality import fatal_sales_lines
from tillroll.plans.typed_reports import store_net_paid_totals
from tillroll.sources.sinks import write_tsv

START, END = 2451392, 2451894
ARRIVED = datetime.datetime(2001, 1, 1)

# date, item, store, quantity, net paid, net paid including tax
SALES = [
    ("2451392", "11", "1", "10", "100.00", "108.00"),   # lower bound is inclusive
    ("2451894", "11", "1", "5", "50.50", "54.50"),      # upper bound is inclusive
    ("2451391", "11", "1", "99", "999.00", "999.00"),   # one day early
    ("2451895", "11", "1", "99", "999.00", "999.00"),   # one day late
    ("", "11", "1", "99", "999.00", "999.00"),          # no date
    ("2451484", "9", "9", "20", "200.00", "216.00"),    # ties with the next row
    ("2451485", "10", "10", "20", "200.00", "216.00"),
    ("2451546", "12", "", "7", "70.00", "75.50"),       # no store
    ("2451547", "", "2", "3", "30.25", "32.50"),        # no item
    ("2451758", "13", "2", "", "10.00", ""),            # no quantity, no taxed amount
    ("2451759", "13", "3", "1", "", "5.00"),            # no net paid
    ("2451850", "14", "4", "2", "0.00", "0.00"),        # zero total
    ("2451851", "15", "5", "4", "-5.00", "-5.50"),      # negative total
    ("2451851", "16", "7", "6", "500.00", "540.00"),    # store absent from the dimension
    ("2451851", "16", "8", "2", "80.00", "86.50"),      # store whose floor space is empty
]
# store key, floor space
STORES = [("1", "9000"), ("2", "9000"), ("3", "9900"), ("4", "9800"), ("5", "9700"), ("6", "9999"),
          ("8", ""), ("9", "5000"), ("10", "5000"), ("", "7000")]


def sales_line(date, item, store, quantity, paid, taxed, fill=""):
    fields = [fill] * 23
    fields[0], fields[2], fields[7], fields[10], fields[20], fields[21] = date, item, store, quantity, paid, taxed
    return "|".join(fields) + "|"


def store_line(key, floor):
    fields = ["x"] * 29
    fields[0], fields[7] = key, floor
    return "|".join(fields) + "|"


def lines_df(spark, lines, file="sales.dat"):
    rows, pos = [], 0
    for line in lines:
        rows.append((file, pos, ARRIVED, line))
        pos += len(line.encode()) + 1
    return spark.createDataFrame(rows, "file string, pos bigint, loaded_at timestamp, line string")


@pytest.fixture
def sales(spark):
    lines = [sales_line(*row) for row in SALES] + ["2451500|1|11|", ""]
    return lines_df(spark, lines)


@pytest.fixture
def stores(spark):
    return lines_df(spark, [store_line(*row) for row in STORES], "store.dat").drop("loaded_at")


def rows(df):
    return [list(r) for r in df.collect()]


def test_stores_by_net_paid_collapse_ties(sales):
    got = rows(L.rank_line_totals(sales, L.STORE_NET_PAID, 10, START, END))
    assert got == [[7, 500.0], [9, 200.0], [1, 150.5], [8, 80.0], [2, 40.25], [4, 0.0], [5, -5.0]]


def test_keep_ties_orders_equal_totals_by_key_text(spark, sales):
    typed, _ = type_sales_lines(sales)
    totals = store_net_paid_totals(typed, START, END)
    ranked = with_position(totals, [F.col("net_paid").desc(), key_text("store_sk").asc()], 10)
    got = rows(ranked.select("store_sk", F.col("net_paid").cast("double")))
    assert got == [[7, 500.0], [10, 200.0], [9, 200.0], [1, 150.5], [8, 80.0], [2, 40.25], [4, 0.0], [5, -5.0]]


def test_items_by_quantity(sales):
    got = rows(L.rank_line_totals(sales, L.ITEM_QUANTITY, 10, START, END))
    assert got == [[9, 20], [11, 15], [16, 8], [12, 7], [15, 4], [14, 2], [13, 1]]


def test_days_by_net_paid_inc_tax(sales):
    got = rows(L.rank_line_totals(sales, L.DAY_NET_PAID_INC_TAX, 10, START, END))
    assert got == [[2451851, 621.0], [2451485, 216.0], [2451392, 108.0], [2451546, 75.5], [2451894, 54.5],
                   [2451547, 32.5], [2451759, 5.0], [2451850, 0.0]]


def test_outer_join_keeps_both_sides(sales, stores):
    joined = L.store_totals_beside_floor_space(sales, stores, START, END)
    got = sorted(rows(joined.select("store_sk", F.col("net_paid").cast("double"), "floor_space")))
    assert got == [[1, 150.5, 9000], [2, 40.25, 9000], [3, 0.0, 9900], [4, 0.0, 9800], [5, -5.0, 9700],
                   [6, 0.0, 9999], [7, 500.0, 0], [8, 80.0, 0], [9, 200.0, 5000], [10, 200.0, 5000]]


def test_floor_space_ranking(sales, stores):
    joined = L.store_totals_beside_floor_space(sales, stores, START, END)
    got = rows(L.rank_by_floor_space(joined, 10))
    assert got == [[1, 150.5, 9000], [2, 40.25, 9000], [10, 200.0, 5000], [9, 200.0, 5000],
                   [7, 500.0, 0], [8, 80.0, 0]]


def test_periods(sales):
    daily = L.daily_totals_by_period(sales, START, END)
    got = rows(daily.groupBy("period").agg(F.sum("net_paid_inc_tax")).orderBy("period"))
    assert got == [[0, 324.0], [1, 291.5], [2, 32.5], [3, 5.0], [4, 675.5]]


@pytest.mark.parametrize("k, start, end", [(0, START, END), (-1, START, END), (10, END, START)])
def test_empty_results(sales, stores, k, start, end):
    for measure in (L.STORE_NET_PAID, L.ITEM_QUANTITY, L.DAY_NET_PAID_INC_TAX):
        assert rows(L.rank_line_totals(sales, measure, k, start, end)) == []
    assert rows(L.rank_by_floor_space(L.store_totals_beside_floor_space(sales, stores, start, end), k)) == []


def test_k_two_takes_the_first_two(sales, stores):
    assert rows(L.rank_line_totals(sales, L.STORE_NET_PAID, 2, START, END)) == [[7, 500.0], [9, 200.0]]
    joined = L.store_totals_beside_floor_space(sales, stores, START, END)
    assert rows(L.rank_by_floor_space(joined, 2)) == [[1, 150.5, 9000], [2, 40.25, 9000]]


def test_bad_numbers_are_rejected_only_when_they_matter(spark):
    lines = lines_df(spark, [
        sales_line("abc", "1", "1", "1", "1.00", "1.00"),       # bad date, complete: rejected
        sales_line("abc", "1", "", "1", "1.00", "1.00"),        # bad date, no store: skipped
        sales_line("2451400", "1", "1", "1", "abc", "1.00"),   # bad amount in range: rejected
        sales_line("2451000", "1", "1", "1", "abc", "1.00"),   # bad amount out of range: skipped
        sales_line("2451400", "1", "x1", "1", "2.00", "1.00"), # bad store: rejected
        sales_line("2451400", "1", "0004", "1", " 3.00", "1.00"),  # padded numbers parse
    ])
    classified = L.classify_sales_lines(lines, L.STORE_NET_PAID, START, END).orderBy("pos")
    got = [(r["reason"], r["counted"]) for r in classified.collect()]
    assert got == [("unparsable sale date", False), (None, False), ("unparsable net_paid", False),
                   (None, False), ("unparsable store_sk", False), (None, True)]
    assert rows(L.line_totals(lines, L.STORE_NET_PAID, START, END).select("store_sk", F.col("net_paid").cast("double"))) == [[4, 3.0]]


def test_duplicate_store_rows_do_not_multiply_sales(spark):
    sales = lines_df(spark, [sales_line("2451400", "1", "1", "1", "10.00", "10.00")])
    stores = lines_df(spark, [store_line("1", "9000"), store_line("1", "9500")], "s.dat").drop("loaded_at")
    joined = L.store_totals_beside_floor_space(sales, stores, START, END)
    assert rows(joined.select("store_sk", F.col("net_paid").cast("double"), "floor_space")) == [[1, 10.0, 9500]]


def test_quantity_sum_does_not_wrap(spark):
    lines = lines_df(spark, [sales_line("2451400", "5", "1", "2147483647", "1.00", "1.00"),
                             sales_line("2451400", "5", "1", "1", "1.00", "1.00")])
    assert rows(L.rank_line_totals(lines, L.ITEM_QUANTITY, 10, START, END)) == [[5, 2147483648]]


def test_text_sink_writes_doubles_like_java(spark, scratch):
    df = spark.createDataFrame([(1, 12345678.90)], "store_sk bigint, net_paid double")
    write_tsv(df, f"{scratch}/out", ordered=True)
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1\t1.23456789E7"]


def test_lone_quote_in_unread_field_is_harmless(spark):
    lines = lines_df(spark, [sales_line("2451400", "1", "3", "1", "7.00", "7.00", fill='"')])
    assert rows(L.rank_line_totals(lines, L.STORE_NET_PAID, 10, START, END)) == [[3, 7.0]]


def test_strict_parsing_finds_lines_that_would_stop_a_report(spark):
    sales = lines_df(spark, [
        sales_line(" 2451400", "1", "1", "1", "1.00", "1.00"),  # blank before the date
        sales_line("2451400", "1", "1", "1", "1e3", "NaN"),     # float literals are fine
        sales_line("2451400", "1", "1", "9999999999", "1,5", "1.00"),  # int overflow, comma money
        sales_line("2451000", "1", "1", "x", "y", "z"),          # out of range: only the date matters
    ])
    stores = lines_df(spark, [store_line("1", " 9000"), store_line("2", "")], "s.dat").drop("loaded_at")
    got = sorted((r.report, r.pos) for r in fatal_sales_lines(sales, stores, START, END).collect())
    first, third = 0, sales.collect()[2].pos
    assert got == sorted([("stores", first), ("floor_space", first), ("items", first), ("days", first),
                          ("items", third), ("stores", third), ("floor_space", third), ("floor_space", 0)])


def test_rejected_lines_are_counted_per_report_and_reason(spark):
    from tillroll.plans.quality import rejected_lines

    sales = lines_df(spark, [
        sales_line("abc", "1", "1", "1", "1.00", "1.00"),        # every report rejects the date
        sales_line("2451400", "x", "1", "1", "1.00", "1.00"),    # items reject the item key
        sales_line("2451400", "1", "1", "1", "1,5", "N/A"),      # money fails for stores and days
    ])
    stores = lines_df(spark, [store_line("1", "big"), store_line("2", "10")], "s.dat").drop("loaded_at")
    got = sorted(tuple(r) for r in rejected_lines(sales, stores, START, END).collect())
    second = sales.collect()[1].pos
    third = sales.collect()[2].pos
    assert got == sorted([
        ("stores", "unparsable sale date", 1, "sales.dat", 0),
        ("stores", "unparsable net_paid", 1, "sales.dat", third),
        ("items", "unparsable sale date", 1, "sales.dat", 0),
        ("items", "unparsable item_sk", 1, "sales.dat", second),
        ("days", "unparsable sale date", 1, "sales.dat", 0),
        ("days", "unparsable net_paid_inc_tax", 1, "sales.dat", third),
        ("floor_space", "unparsable sale date", 1, "sales.dat", 0),
        ("floor_space", "unparsable net_paid", 1, "sales.dat", third),
        ("floor_space", "unparsable floor_space", 1, "s.dat", 0),
    ])


def test_resent_files_ignore_line_endings_but_not_order(spark):
    from tillroll.plans.quality import resent

    first = [sales_line(*row) for row in SALES[:4]]
    rows = []
    for name, lines, day in (("a.dat", first, 1), ("b.dat", [l + "\r" for l in first], 2),
                             ("c.dat", list(reversed(first)), 3), ("d.dat", first, 4), ("e.dat", first[:3], 5)):
        pos = 0
        for line in lines:
            rows.append((name, pos, datetime.datetime(2001, 1, day), line))
            pos += len(line.encode()) + 1
    lines = spark.createDataFrame(rows, "file string, pos bigint, loaded_at timestamp, line string")
    got = sorted(tuple(r) for r in resent(lines).collect())
    assert got == [("b.dat", "a.dat", 4), ("d.dat", "a.dat", 4)]


def test_line_numbers_span_partitions(spark):
    from tillroll.operators.numbering import number_within

    # made-up rows: one large group and two small ones, positions out of order
    rows = [("big", p * 7) for p in range(500)][::-1] + [("x", 3), ("x", 1), ("y", 5)]
    df = spark.createDataFrame(rows, "file string, pos bigint").repartition(5)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = (df.repartitionByRange("file", "pos").where(F.col("file") == "big")
                  .select(F.spark_partition_id().alias("p")).distinct().count())
        got = {(r.file, r.pos): r.line_no for r in number_within(df, "file", "pos").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spread > 1
    assert got[("big", 0)] == 0 and got[("big", 7 * 499)] == 499
    assert all(got[("big", p * 7)] == p for p in range(500))
    assert got[("x", 1)] == 0 and got[("x", 3)] == 1 and got[("y", 5)] == 0


def test_rank_totals_collapses_or_keeps_ties(spark):
    from tillroll.operators.ranking import rank_totals

    # made-up totals: 9 and 10 tie, as do 3 and 30
    totals = spark.createDataFrame([(9, 200), (10, 200), (1, 150), (3, 5), (30, 5)], "k bigint, t bigint")
    assert [tuple(r) for r in rank_totals(totals, "k", "t", 10).collect()] == [(9, 200), (1, 150), (30, 5)]
    assert [tuple(r) for r in rank_totals(totals, "k", "t", 4, ties="keep").collect()] == [
        (10, 200), (9, 200), (1, 150), (3, 5)]
    with pytest.raises(ValueError):
        rank_totals(totals, "k", "t", 1, ties="other")


def test_ranks_within_a_group_span_partitions(spark):
    from tillroll.operators.numbering import rank_within

    # made-up totals: one large group with ties, and a small one
    rows = [("big", i, float(i // 3)) for i in range(300)] + [("small", 1, 5.0), ("small", 2, 5.0), ("small", 3, 1.0)]
    df = spark.createDataFrame(rows, "g string, k long, v double").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.k): r.rank for r in rank_within(df, "g", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g, k, v in rows:
        assert got[(g, k)] == 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)


def test_quantities_must_fit_32_bits(spark):
    fits, wide = ("2451400", "7", "1", "2147483647", "1", "1"), ("2451400", "7", "1", "3000000000", "1", "1")
    lines = lines_df(spark, [sales_line(*fits), sales_line(*fits), sales_line(*wide)])
    assert [tuple(r) for r in L.rank_line_totals(lines, L.ITEM_QUANTITY, 5, START, END).collect()] == [(7, 2 * (2**31 - 1))]
    rejected = L.rejected_sales_lines(lines, L.ITEM_QUANTITY, START, END).collect()
    assert [(r.line, r.reason) for r in rejected] == [(sales_line(*wide), "unparsable quantity")]
