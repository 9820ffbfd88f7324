"""Streaming jobs over files delivered in waves, with a stop and restart between."""

from __future__ import annotations

import os

import pytest

from pyspark import TaskContext
from pyspark.sql import functions as F

from tillroll.plans import line_reports as L
from tillroll.plans.ingest import type_sales_lines
from tillroll.sources.text_files import read_text_lines
from tillroll.streaming import jobs
from tests.conftest import assert_same_rows
from tests.test_hand_fixture import SALES, sales_line

START, END = 2451392, 2451894
DAY = 86400


def deliver(folder, name, lines, arrived, crlf=False):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    newline = "\r\n" if crlf else "\n"
    with open(path, "wb") as handle:
        handle.write((newline.join(lines) + newline).encode("utf-8"))
    os.utime(path, (arrived, arrived))


# Made-up deliveries: (name, lines, arrival time); the last file resends the first.
BASE = 975628800  # 2000-12-01
FILES = [
    ("a.dat", [sales_line(*r) for r in SALES[:6]], BASE),
    ("b.dat", [sales_line(*r) for r in SALES[6:11]] + [""], BASE + DAY),
    ("c.dat", [sales_line(*r) for r in SALES[11:]] + ["2451500|x|", sales_line("abc", "1", "1", "1", "1", "1")],
     BASE + 2 * DAY),
    ("d.dat", [sales_line(*r) for r in SALES[:6]], BASE + 40 * DAY),
]


def run_in_waves(scratch, start_job):
    landing = f"{scratch}/landing"
    os.makedirs(landing, exist_ok=True)
    for wave in (FILES[:2], FILES[2:]):
        for name, lines, arrived in wave:
            deliver(landing, name, lines, arrived, crlf=name == "b.dat")
        queries = start_job(landing)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
    return landing


def test_ingest_loads_every_line_exactly_once(spark, scratch):
    landing = run_in_waves(scratch, lambda landing: jobs.ingest_stream(
        spark, landing, f"{scratch}/table", f"{scratch}/rejected", f"{scratch}/ck", files_per_batch=1))
    # a third start with nothing new adds nothing
    jobs.ingest_stream(spark, landing, f"{scratch}/table", f"{scratch}/rejected", f"{scratch}/ck",
                       files_per_batch=1).awaitTermination()
    good, rejected = type_sales_lines(read_text_lines(spark, landing))
    loaded = jobs.loaded_sales(spark, f"{scratch}/table")
    assert_same_rows(loaded.collect(), good.collect())
    got_rejects = spark.read.parquet(f"{scratch}/rejected").select("file", "pos", "reason")
    assert_same_rows(got_rejects.collect(), rejected.select("file", "pos", "reason").collect())
    assert loaded.select("file", "pos").distinct().count() == loaded.count()


def test_daily_totals_and_rejects(spark, scratch):
    run_in_waves(scratch, lambda landing: jobs.daily_totals_stream(
        spark, landing, f"{scratch}/updates", f"{scratch}/rejected", f"{scratch}/ck", files_per_batch=1))
    got = {r.date_sk: r.net_paid_inc_tax for r in jobs.current_daily_totals(spark, f"{scratch}/updates").collect()}
    assert got[2451392] == 216.0 and got[2451851] == 621.0 and got[2451391] == 1998.0
    assert 2451758 not in got
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [r.reason for r in rejected] == ["unparsable sale date"]


def test_ranking_after_each_batch(spark, scratch):
    landing = run_in_waves(scratch, lambda landing: jobs.top_stores_stream(
        spark, landing, f"{scratch}/rankings", f"{scratch}/ck", files_per_batch=1))
    got = [list(r) for r in jobs.current_ranking(spark, f"{scratch}/rankings").orderBy(F.desc("net_paid")).collect()]
    batch = L.rank_line_totals(read_text_lines(spark, landing), L.STORE_NET_PAID, 10, START, END)
    assert got == [list(r) for r in batch.collect()]
    assert got[:3] == [[7, 500.0], [9, 400.0], [1, 301.0]]
    rejected = spark.read.parquet(f"{scratch}/rankings_rejected").collect()
    assert [(r.file, r.reason) for r in rejected] == [("c.dat", "unparsable sale date")]
    assert spark.read.parquet(f"{scratch}/rankings").select("batch_id").distinct().count() == 4


@pytest.mark.parametrize("split_bytes", [None, 200])
def test_distinct_lines_forward_first_occurrences(spark, scratch, split_bytes):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        landing = run_in_waves(scratch, lambda landing: jobs.distinct_lines_stream(
            spark, landing, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = {r.line: (r.file, r.pos, r.copies) for r in jobs.distinct_lines_so_far(spark, f"{scratch}/out").collect()}
    lines = read_text_lines(spark, landing).collect()
    expected = {}
    for r in sorted(lines, key=lambda r: (r.loaded_at, r.file, r.pos)):
        content = r.line[:-1] if r.line.endswith("\r") else r.line
        if content.strip():
            file, pos, copies = expected.get(content, (r.file, r.pos, 0))
            expected[content] = (file, pos, copies + 1)
    assert got == expected
    assert got[sales_line(*SALES[0])] == ("a.dat", 0, 2)
    forwarded = jobs.forwarded_lines(spark, f"{scratch}/out").collect()
    assert sorted(r.line for r in forwarded) == sorted(got)
    resent_first = [r for r in forwarded if r.line == sales_line(*SALES[0])]
    assert [(r.file, r.batch_id) for r in resent_first] == [("a.dat", 0)]


def test_late_lines_per_load_day(spark, scratch):
    run_in_waves(scratch, lambda landing: jobs.late_lines_stream(
        spark, landing, f"{scratch}/updates", f"{scratch}/ck", max_delay=2, files_per_batch=1))
    got = {str(r.load_day): (r.lines, r.dated, r.late) for r in jobs.late_lines_so_far(spark, f"{scratch}/updates").collect()}
    assert got["2000-12-01"] == (6, 5, 3)
    assert got["2000-12-02"] == (6, 5, 5)


def test_watermark_closes_days_and_drops_late_lines(spark, scratch):
    landing = f"{scratch}/landing"
    early = [sales_line("2451600", "1", "1", "1", "10.00", "1.00")]
    later = [sales_line("2451620", "1", "1", "1", "20.00", "1.00")]
    late = [sales_line("2451601", "1", "1", "1", "30.00", "1.00")]  # behind the watermark by then
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    # Made-up typing errors: dates far ahead, which must not close any day.
    ahead = [sales_line(date, "1", "1", "1", "5.00", "1.00") for date in ("2461600", "9223372036854775807")]
    also_early = [sales_line("2451600", "1", "1", "1", "7.00", "1.00")]
    for day, (name, lines) in enumerate((("0.dat", ahead), ("1.dat", early), ("1b.dat", also_early), ("2.dat", later), ("3.dat", late))):
        deliver(landing, name, lines, BASE + day * DAY)
        for query in jobs.store_day_totals_stream(spark, landing, out, ck, lateness_days=7, files_per_batch=1):
            query.awaitTermination()
    got = [list(r) for r in spark.read.parquet(out).collect()]
    assert got == [[1, 2451600, 17.0, 2]]
    assert [r.reason for r in spark.read.parquet(f"{out}_rejected").collect()] == ["sale date after arrival"] * 2


def test_first_occurrence_is_forwarded_from_a_batch_with_copies(spark, scratch):
    landing, shared = f"{scratch}/landing", [sales_line(*r) for r in SALES[:6]]
    for day, name in enumerate(("z.dat", "y.dat", "x.dat")):
        deliver(landing, name, shared, BASE + day * DAY)
    for query in jobs.distinct_lines_stream(spark, landing, f"{scratch}/out", f"{scratch}/ck"):
        query.awaitTermination()
    forwarded = jobs.forwarded_lines(spark, f"{scratch}/out").collect()
    assert sorted((r.line, r.file) for r in forwarded) == sorted((line, "z.dat") for line in set(shared))


@pytest.mark.parametrize("start", [
    pytest.param(lambda *args: jobs.top_stores_stream(*args), id="top stores"),
    pytest.param(lambda *args: jobs.distinct_lines_stream(*args), id="distinct lines"),
    pytest.param(lambda *args: jobs.daily_totals_stream(*args[:3], f"{args[2]}_rejected", args[3]), id="daily totals"),
    pytest.param(lambda *args: jobs.store_day_totals_stream(*args), id="store and day totals"),
    pytest.param(lambda *args: [jobs.late_lines_stream(*args)], id="late lines"),
    pytest.param(lambda *args: [jobs.ingest_stream(*args[:3], f"{args[2]}_rejected", args[3])], id="ingest"),
])
def test_many_small_files_make_one_batch_and_few_tasks(spark, scratch, start):
    for i in range(130):
        deliver(f"{scratch}/landing", f"{i:03}.dat", [sales_line(*SALES[0])], BASE + i)
    first = spark.sparkContext.parallelize([0], 1).mapPartitions(lambda _: [TaskContext.get().taskAttemptId()]).first()
    for query in start(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"):
        query.awaitTermination()
        assert [p.numInputRows for p in query.recentProgress if p.numInputRows] in ([130], [260])  # a batch may be read twice
    last = spark.sparkContext.parallelize([0], 1).mapPartitions(lambda _: [TaskContext.get().taskAttemptId()]).first()
    assert last - first < 1000
