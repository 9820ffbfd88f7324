"""Filled gaps, refunds, explained changes and settled months on small hand-made tables."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.changes import explain_change
from tillroll.plans.refunds import cover_refunds
from tillroll.plans.repairs import repair, write_repaired_sales
from tillroll.plans.settling import settle_months
from tillroll.sources import tables


def sales_rows(spark, rows: list[dict]):
    """Sales rows with the given columns; all others are null."""
    names = list(dict.fromkeys(name for row in rows for name in row))
    given = spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows],
                                  ", ".join(f"{n} {'string' if 'paid' in n or 'ext' in n or 'amt' in n else 'long'}"
                                            for n in names))
    return given.select(*[(F.col(n) if n in names else F.lit(None)).cast(t).alias(n)
                          for n, t in schemas.STORE_SALES_COLUMNS])


def test_repairing_fills_certain_gaps_only(spark):
    sales = sales_rows(spark, [
        {"ss_ticket_number": 1, "ss_item_sk": 1, "ss_store_sk": 7, "ss_customer_sk": 3},
        {"ss_ticket_number": 1, "ss_item_sk": 2, "ss_customer_sk": 4},
        {"ss_ticket_number": 1, "ss_item_sk": 3},  # two buyers on the ticket: unknown
        {"ss_ticket_number": 1, "ss_item_sk": 3},
        {"ss_ticket_number": 2, "ss_item_sk": 1, "ss_ext_sales_price": "5.00", "ss_coupon_amt": "1.50",
         "ss_ext_tax": "0.25"},
        {"ss_ticket_number": 3, "ss_item_sk": 1, "ss_ext_sales_price": "99999.99", "ss_coupon_amt": "-1.00",
         "ss_ext_tax": "0.25"}])  # the sum has too many digits
    found = sorted((r.ss_ticket_number, r.ss_item_sk, r.ss_store_sk, r.ss_customer_sk, str(r.ss_net_paid),
                    str(r.ss_net_paid_inc_tax), r.filled) for r in repair(sales).collect())
    assert found == [(1, 1, 7, 3, "None", "None", 0), (1, 2, 7, 4, "None", "None", 1),
                     (1, 3, 7, None, "None", "None", 1), (1, 3, 7, None, "None", "None", 1),
                     (2, 1, None, None, "3.50", "3.75", 2), (3, 1, None, None, "None", "None", 0)]


def test_repaired_sales_need_no_more_repairs(spark, data_root, scratch):
    write_repaired_sales(spark, f"{data_root}/odd", f"{scratch}/store_sales.parquet")
    repaired = tables.store_sales(spark, scratch)
    assert repaired.where("filled > 0").count()
    assert not repair(repaired.drop("filled")).where("filled > 0").count()


def test_a_ticket_with_very_many_lines_is_split_over_tasks(spark, scratch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    row = {name: F.lit(None).cast(kind) for name, kind in schemas.STORE_SALES_COLUMNS}
    row |= {"ss_item_sk": F.col("id"), "ss_store_sk": F.when(F.col("id") == 0, 5).cast("long"),
            "ss_ticket_number": F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id"))}
    rows = spark.range(0, 200_000, 1, 8).select(*[value.alias(name) for name, value in row.items()])
    rows.write.parquet(f"{scratch}/store_sales.parquet")
    sales = tables.store_sales(spark, scratch)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = repair(sales).where("filled = 1").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 180_000 - 1
    assert len(tasks) > 1


def test_refunds_take_units_in_order(spark):
    rng = random.Random(5)
    rows = [(t, i, rng.choice([1, 1, 2, None]), rng.choice([10, 11, 12, 13, None]), rng.randint(-4, 4))
            for t in range(120) for i in range(2)]
    sales = sales_rows(spark, [dict(zip(("ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_sold_date_sk",
                                         "ss_quantity"), r)) for r in rows + rows[:30]])
    balance, expected = defaultdict(int), {}
    for t, i, c, d, q in sorted(rows, key=lambda r: (r[3] or 0, r[4] < 0, r[0])):
        if c is None or d is None:
            if q < 0:
                expected[t, i] = (-q, None)
        elif q > 0:
            balance[c, i] += q
        elif q < 0:
            took = min(balance[c, i], -q)
            balance[c, i] -= took
            expected[t, i] = (-q, took)
    found = cover_refunds(sales).collect()
    assert len(found) == len(expected)
    assert {(r.ticket_number, r.item_sk): (r.refunded_units, r.covered_units) for r in found} == expected


def test_effects_add_up_to_the_change(spark):
    def line(day, item, units, paid, store=1):
        return {"ss_sold_date_sk": day, "ss_item_sk": item, "ss_quantity": units, "ss_net_paid": paid,
                "ss_store_sk": store, "ss_ticket_number": 1}
    sales = sales_rows(spark, [line(1, 1, 10, "100.00"), line(5, 1, 20, "240.00"), line(5, 2, 1, "50.00"),
                               line(1, 1, 1, "5.00", 2), line(9, 1, 1, "5.00", 2), line(5, 1, 3, "9.00", None)])
    found = {r.store_sk: tuple(r)[1:] for r in explain_change(sales, (1, 4), (5, 8)).collect()}
    assert found[1] == pytest.approx((100, 290, 110, 40, 40))
    assert found[2] == (5, 0, None, None, None)


def test_months_settle_when_late_lines_no_longer_matter(spark):
    def line(file, pos, day, date, paid):
        at = datetime.datetime(2000, *day, 12, tzinfo=datetime.timezone.utc)
        return file, pos, at, "|".join([str(date)] + [""] * 19 + [paid])
    january = 2451545  # 2000-01-01
    lines = spark.createDataFrame([
        line("a", 0, (1, 5), january, "100"), line("b", 0, (2, 1), january + 30, "900.00"),
        line("c", 0, (2, 3), january, "500"), line("d", 0, (2, 9), january, "1."),
        line("d", 9, (2, 9), january, "1.005"),
        line("e", 0, (2, 20), january, "500"),  # c, sent again
        line("f", 0, (3, 20), january + 31, "7")], "file string, pos long, loaded_at timestamp, line string")
    found = {tuple(r) for r in settle_months(lines).collect()}
    assert found == {(datetime.date(2000, 1, 1), 1000.0, 1501.0, datetime.date(2000, 2, 3)),
                     (datetime.date(2000, 2, 1), 0.0, 7.0, datetime.date(2000, 3, 20))}
