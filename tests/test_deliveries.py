"""The reporting table over repeated and interrupted runs; all lines are made up for the test."""

from __future__ import annotations

import datetime

import pytest

from tests.test_hand_fixture import sales_line
from tillroll.plans import deliveries

COLUMNS = "file string, pos bigint, loaded_at timestamp, line string"
AUGUST, OCTOBER = 2451392, 2451460


def delivered(spark, **files):
    """Each file arrives a day after the one before."""
    rows = [(name, 200 * i, datetime.datetime(2001, 1, 1 + day), line)
            for day, (name, lines) in enumerate(files.items()) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, COLUMNS)


def line(date, item, store="1", paid="5.00"):
    fields = sales_line(str(date), item, store, "1", paid, "", fill="").split("|")
    fields[9] = "77"
    return "|".join(fields)


@pytest.fixture
def stores(spark):
    return spark.createDataFrame([(1, "TX", None), (1, "NM", 900), (None, "ZZ", 1)],
                                 "s_store_sk long, s_state string, s_floor_space long")


def test_runs_add_each_file_once(spark, stores, scratch, monkeypatch):
    table = f"{scratch}/table"
    a, b = [line(AUGUST, "1"), line(AUGUST, "1"), ""], [line(OCTOBER, "2", store="2"), line("", "3", paid="x"), "1|2"]
    again = [x + "\r" for x in a]
    assert deliveries.add_deliveries(spark, delivered(spark, a=a, again=again), stores, table) == 1
    everything = delivered(spark, a=a, again=again, b=b, turned=a[::-1])

    def stop(df, path, **_):
        if path.endswith("_files"):
            raise RuntimeError("stopped")
        write(df, path, **_)
    write = deliveries.write_parquet
    monkeypatch.setattr(deliveries, "write_parquet", stop)
    with pytest.raises(RuntimeError):
        deliveries.add_deliveries(spark, everything, stores, table)
    monkeypatch.undo()
    assert deliveries.delivered_rows(spark, table).count() == 2
    assert deliveries.add_deliveries(spark, everything, stores, table) == 2  # turned has the lines in another order
    assert deliveries.add_deliveries(spark, everything, stores, table) == 0
    rows = deliveries.delivered_rows(spark, table)
    found = sorted((r.file, r.pos, str(r.sale_date), r.state, r.floor_space, r.item_sk) for r in rows.collect())
    assert found == [("a", 0, "1999-08-01", "TX", 900, 1), ("a", 200, "1999-08-01", "TX", 900, 1),
                     ("b", 0, "1999-10-08", None, None, 2),
                     ("turned", 200, "1999-08-01", "TX", 900, 1), ("turned", 400, "1999-08-01", "TX", 900, 1)]
    rejected = deliveries.delivered_rows(spark, table, rejected=True).collect()
    assert sorted((r.file, r.pos, r.reason) for r in rejected) == [("b", 200, "bad net_paid"), ("b", 400, "short line")]
    files = rows.where("month = '1999-10'").select("_metadata.file_path").distinct().collect()
    assert len(files) == 1 and "month=1999-10" in files[0][0]
    scan = rows.where("month = '1999-10'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in scan.replace("IsNotNull", "isnotnull")
