"""Reading raw text files with byte positions, and the jobs that write reports.

All files here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import line_reports as L
from tillroll.sources.text_files import read_text_lines
from tests.test_hand_fixture import SALES, STORES, sales_line, store_line

START, END = 2451392, 2451894


def write(folder, name, lines, newline="\n", end_newline=True):
    os.makedirs(folder, exist_ok=True)
    data = newline.join(lines) + (newline if end_newline else "")
    with open(f"{folder}/{name}", "wb") as handle:
        handle.write(data.encode("utf-8"))
    return data.encode("utf-8")


def expected_positions(data: bytes):
    out, pos = [], 0
    for piece in data.split(b"\n"):
        out.append((pos, piece.decode("utf-8")))
        pos += len(piece) + 1
    return out[:-1] if data.endswith(b"\n") else out


@pytest.mark.parametrize("split_bytes", [None, 64, 1000])
def test_positions_are_byte_offsets_across_splits(spark, scratch, split_bytes):
    lines = [f"{i}|café|{'x' * (i % 37)}|" for i in range(300)] + ["", "   ", "last"]
    data_a = write(scratch, "a.dat", lines, newline="\r\n")
    data_b = write(scratch, "b.dat", lines[:40], end_newline=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if split_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_text_lines(spark, scratch).select("file", "pos", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    expected = [("a.dat", p, l) for p, l in expected_positions(data_a)]
    expected += [("b.dat", p, l) for p, l in expected_positions(data_b)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_loaded_at_is_the_arrival_time(spark, scratch):
    write(scratch, "a.dat", ["1|2|"])
    os.utime(f"{scratch}/a.dat", (946684800, 946684800))
    row = read_text_lines(spark, scratch).first()
    assert row.loaded_at.isoformat() == "2000-01-01T00:00:00"


def _stage(scratch):
    sales = [sales_line(*row) for row in SALES] + ["2451500|1|11|", "", sales_line("abc", "1", "1", "1", "1", "1")]
    write(f"{scratch}/sales", "part-1.dat", sales[:8])
    write(f"{scratch}/sales/later", "part-2.dat", sales[8:])
    write(f"{scratch}/stores", "store.dat", [store_line(*row) for row in STORES] + [store_line("x", "1")])


def test_report_job_writes_aggregate_ranking_and_rejects(spark, scratch):
    _stage(scratch)
    out = f"{scratch}/out"
    ranking = L.run_line_report(spark, L.STORE_NET_PAID, 10, START, END, f"{scratch}/sales", out)
    assert [list(r) for r in ranking.collect()][:3] == [[7, 500.0], [9, 200.0], [1, 150.5]]
    text = [r.value for r in spark.read.text(f"{out}/ranking").collect()]
    assert text[:3] == ["7\t500.0", "9\t200.0", "1\t150.5"]
    totals = {r.value.split("\t")[0] for r in spark.read.text(f"{out}/totals").collect()}
    assert totals == {"1", "2", "4", "5", "7", "8", "9", "10"}
    rejected = [r.value.split("\t") for r in spark.read.text(f"{out}/rejected").collect()]
    assert [(f, reason) for f, _, reason in rejected] == [("part-2.dat", "unparsable sale date")]
    with pytest.raises(FileExistsError):
        L.run_line_report(spark, L.STORE_NET_PAID, 10, START, END, f"{scratch}/sales", out)


def test_resume_from_saved_totals_needs_no_lines(spark, scratch):
    _stage(scratch)
    out = f"{scratch}/out"
    L.run_line_report(spark, L.ITEM_QUANTITY, 10, START, END, f"{scratch}/sales", out)
    with open(f"{out}/totals/extra.txt", "w") as handle:
        handle.write("\n77\t2.0E1\n")  # a saved total in exponent notation, and a blank line
    resumed = L.rank_saved_totals(spark, f"{out}/totals", L.ITEM_QUANTITY, 3)
    assert [list(r) for r in resumed.collect()] == [[9, 20], [11, 15], [16, 8]]


def test_floor_space_job(spark, scratch):
    _stage(scratch)
    out = f"{scratch}/out"
    ranking = L.run_floor_space_report(spark, 10, START, END, f"{scratch}/sales", f"{scratch}/stores", out)
    assert [list(r) for r in ranking.collect()] == [[1, 150.5, 9000], [2, 40.25, 9000], [10, 200.0, 5000],
                                                     [9, 200.0, 5000], [7, 500.0, 0], [8, 80.0, 0]]
    joined = spark.read.option("sep", "\t").csv(f"{out}/joined").collect()
    assert len(joined) == 10
    text = [r.value for r in spark.read.text(f"{out}/ranking").collect()]
    assert text[0] == "1\t150.5\t9000"
    reasons = sorted(r.value.split("\t")[2] for r in spark.read.text(f"{out}/rejected").collect())
    assert reasons == ["unparsable sale date", "unparsable store_sk"]


def test_period_folders_are_pruned_on_read(spark, scratch):
    _stage(scratch)
    out = f"{scratch}/out"
    L.run_daily_totals_by_period(spark, START, END, f"{scratch}/sales", out)
    assert sorted(d for d in os.listdir(out) if d.startswith("period=")) == [f"period={p}" for p in range(5)]
    one = spark.read.parquet(out).where(F.col("period") == 4)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and "(period#" in plan
    assert sorted(r.net_paid_inc_tax for r in one.collect()) == [54.5, 621.0]


def test_strict_mode_stops_on_a_malformed_number(spark, scratch):
    _stage(scratch)
    with pytest.raises(L.MalformedLineError, match="part-2.dat"):
        L.run_line_report(spark, L.STORE_NET_PAID, 10, START, END, f"{scratch}/sales", f"{scratch}/out",
                          fail_on_malformed=True)
    assert not os.path.exists(f"{scratch}/out/totals")
    ranking = L.run_line_report(spark, L.ITEM_QUANTITY, 10, START, END, f"{scratch}/sales", f"{scratch}/ok",
                                fail_on_malformed=False)
    assert ranking.count() == 7


def test_command_line_runs_a_report(spark, scratch):
    from tillroll import cli

    _stage(scratch)
    assert cli.main(["days", "3", str(START), str(END), f"{scratch}/sales", f"{scratch}/out"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/out/ranking").collect()] == [
        "2451851\t621.0", "2451485\t216.0", "2451392\t108.0"]
    assert cli.main(["days", "3", str(START), str(END), f"{scratch}/sales", f"{scratch}/out"]) == 1
    assert cli.main(["stores", "x"]) == 2


def test_resumed_ranking_is_written_in_rank_order(spark, scratch):
    from tillroll.plans.saved_ranking import resume_store_ranking

    _stage(scratch)
    out = f"{scratch}/out"
    L.run_line_report(spark, L.STORE_NET_PAID, 10, START, END, f"{scratch}/sales", out)
    ranking = resume_store_ranking(spark, f"{out}/totals", f"{scratch}/resumed", k=3)
    assert [list(r) for r in ranking.collect()] == [[7, 500.0], [9, 200.0], [1, 150.5]]
    assert [r.value for r in spark.read.text(f"{scratch}/resumed").collect()] == ["7\t500.0", "9\t200.0", "1\t150.5"]


def test_command_line_floor_space_and_periods(spark, scratch):
    from tillroll import cli

    _stage(scratch)
    args = [str(START), str(END), f"{scratch}/sales"]
    assert cli.main(["floor_space", "2", *args, f"{scratch}/stores", f"{scratch}/r4"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/r4/ranking").collect()] == [
        "1\t150.5\t9000", "2\t40.25\t9000"]
    assert cli.main(["periods", *args, f"{scratch}/periods"]) == 0
    periods = sorted(r.period for r in spark.read.parquet(f"{scratch}/periods").select("period").distinct().collect())
    assert periods == [0, 1, 2, 3, 4]
    assert cli.main(["--strict", "stores", "10", *args, f"{scratch}/strict"]) == 1
