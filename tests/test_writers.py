"""Jobs that write tables: loads, quarantine, deduplicated sales, store table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import ingest, quality
from tillroll.sources import tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_append_adds_each_file_once(spark, sf, scratch):
    lines = tables.store_sales_text(spark, sf)
    first_files = lines.select("file").distinct().orderBy("file").limit(100)
    first = lines.join(first_files, "file", "left_semi")
    table, rejected = f"{scratch}/sales", f"{scratch}/rejected"
    assert ingest.append_sales_lines(spark, first, table, rejected) == 100
    assert ingest.append_sales_lines(spark, first, table, rejected) == 0
    total_files = lines.select("file").distinct().count()
    assert ingest.append_sales_lines(spark, lines, table, rejected) == total_files - 100
    loaded = ingest.loaded_rows(spark, table)
    good, bad = ingest.type_sales_lines(lines)
    assert loaded.count() == good.count()
    assert loaded.select("file", "pos").distinct().count() == loaded.count()
    assert ingest.loaded_rows(spark, table, rejected).count() == bad.count()
    assert loaded.columns[:23] == list(schemas.STORE_SALES_NAMES)
    assert dict(loaded.dtypes)["ss_net_paid"] == "decimal(7,2)"


def test_a_stopped_load_can_be_run_again(spark, sf, scratch, monkeypatch):
    lines = tables.store_sales_text(spark, sf)
    table, rejected, write = f"{scratch}/sales", f"{scratch}/rejected", ingest.write_parquet

    def stop_before_manifest(df, path, **options):
        if path.endswith("_files"):
            raise RuntimeError("stopped")
        write(df, path, **options)

    monkeypatch.setattr(ingest, "write_parquet", stop_before_manifest)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.append_sales_lines(spark, lines, table, rejected)
    monkeypatch.undo()
    assert ingest.append_sales_lines(spark, lines, table, rejected) > 0
    loaded = ingest.loaded_rows(spark, table)
    assert loaded.count() == loaded.select("file", "pos").distinct().count() == ingest.type_sales_lines(lines)[0].count()


def test_files_that_come_late_on_a_merged_day_are_merged(spark, sf, scratch):
    from tillroll.plans import load_merge

    lines = tables.store_sales_text(spark, sf).withColumn("loaded_at", F.lit("2003-01-01 10:00:00").cast("timestamp"))
    early = lines.where(F.xxhash64("file") % 2 == 0)
    assert load_merge.merge_load_days(spark, early, f"{scratch}/late") == 1
    plan = load_merge.files_to_merge(spark, lines, f"{scratch}/late")._jdf.queryExecution().executedPlan().toString()
    assert "file:string" in plan and "line:string" not in plan
    assert load_merge.merge_load_days(spark, lines, f"{scratch}/late") == 1
    assert load_merge.merge_load_days(spark, lines, f"{scratch}/late") == 0
    load_merge.merge_load_days(spark, lines, f"{scratch}/all")
    a, b = (load_merge.saved_totals(spark, f"{scratch}/{name}") for name in ("late", "all"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_deduplicated_table_is_stable(spark, sf, scratch):
    once = f"{scratch}/once"
    quality.write_deduplicated_sales(spark, sf, f"{once}/store_sales.parquet")
    twice = f"{scratch}/twice"
    quality.write_deduplicated_sales(spark, once, f"{twice}/store_sales.parquet")
    a = tables.store_sales(spark, once)
    b = tables.store_sales(spark, twice)
    assert a.count() == b.count() == tables.store_sales(spark, sf).distinct().count()
    assert a.exceptAll(b).count() == 0
    assert a.select("ss_item_sk", "ss_ticket_number").distinct().count() == a.count()


def test_quarantine_keeps_every_column_and_the_rule(spark, sf, scratch):
    quality.quarantine_violations(spark, sf, f"{scratch}/quarantine")
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.columns == list(schemas.STORE_SALES_NAMES) + ["rule"]
    assert q.count() == quality.line_arithmetic_violations(spark, sf).count()


def test_store_table_and_rejects(spark, sf, scratch):
    ingest.write_store_table(spark, tables.store_text(spark, sf), f"{scratch}/store", f"{scratch}/store_rejected")
    good = spark.read.parquet(f"{scratch}/store")
    bad = spark.read.parquet(f"{scratch}/store_rejected")
    assert good.count() + bad.count() == tables.store_text(spark, sf).where(F.trim("line") != "").count()
    assert set(r.reason for r in bad.collect()) <= {"short line"} | {f"bad {c}" for c in schemas.STORE_NAMES}


def test_load_day_merges_in_steps_equal_one_merge(spark, sf, scratch):
    import datetime

    from tillroll.plans import load_merge

    lines = tables.store_sales_text(spark, sf)
    stepwise, at_once = f"{scratch}/steps", f"{scratch}/once"
    days = [datetime.date(1999, 1, 1), datetime.date(2000, 6, 1)]
    merged = [load_merge.merge_load_days(spark, lines, stepwise, through=day) for day in days]
    merged.append(load_merge.merge_load_days(spark, lines, stepwise))
    assert all(m > 0 for m in merged)
    assert load_merge.merge_load_days(spark, lines, stepwise, through=days[0]) == 0
    assert load_merge.merge_load_days(spark, lines, stepwise) == 0
    load_merge.merge_load_days(spark, lines, at_once)
    a = load_merge.saved_totals(spark, stepwise)
    b = load_merge.saved_totals(spark, at_once)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    recorded = spark.read.parquet(f"{stepwise}/manifest").where("load_day IS NOT NULL")
    assert recorded.count() == recorded.select("load_day").distinct().count() == sum(merged)
    spans = spark.read.parquet(f"{stepwise}/manifest").where("span IS NOT NULL")
    assert spans.select("version").distinct().count() == 3
