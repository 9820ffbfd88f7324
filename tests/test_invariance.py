"""The same answers from text and from Parquet, and for any partition count."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.ranking import top_k_distinct_totals
from tillroll.plans import line_reports as L
from tillroll.plans import store_metrics, time_series, typed_reports
from tillroll.sources import tables
from tests.conftest import assert_same_rows

START, END = 2451392, 2451894


def as_lines(df, names):
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names]
    return df.select(F.lit("typed.dat").alias("file"), F.monotonically_increasing_id().alias("pos"),
                     F.lit(datetime.datetime(2003, 1, 1)).alias("loaded_at"),
                     F.concat(F.concat_ws("|", *cells), F.lit("|")).alias("line"))


@pytest.fixture(scope="module")
def typed(spark, data_root):
    sf = f"{data_root}/sf0.01"
    return tables.store_sales(spark, sf), tables.store(spark, sf)


def test_text_and_parquet_give_the_same_rankings(spark, typed):
    sales, stores = typed
    lines = as_lines(sales, schemas.STORE_SALES_NAMES)
    pairs = [(L.STORE_NET_PAID, typed_reports.store_net_paid_totals(sales, START, END)),
             (L.ITEM_QUANTITY, typed_reports.item_quantity_totals(sales, START, END)),
             (L.DAY_NET_PAID_INC_TAX, typed_reports.day_net_paid_inc_tax_totals(sales, START, END))]
    for measure, totals in pairs:
        from_text = L.rank_line_totals(lines, measure, 10, START, END).collect()
        from_parquet = top_k_distinct_totals(totals, measure.key, measure.value, 10).collect()
        assert [tuple(r) for r in from_text] == [(r[0], float(r[1]) if measure.money else r[1]) for r in from_parquet]
    store_lines = as_lines(stores, schemas.STORE_NAMES).drop("loaded_at")
    text_joined = L.store_totals_beside_floor_space(lines, store_lines, START, END)
    parquet_joined = typed_reports.totals_beside_floor_space(sales, stores, START, END)
    assert [tuple(r) for r in L.rank_by_floor_space(text_joined, 10).collect()] == \
           [tuple(r) for r in L.rank_by_floor_space(parquet_joined, 10).collect()]


@pytest.mark.parametrize("query", [L.top_items_by_quantity, typed_reports.top_items_by_quantity_keep_ties,
                                   store_metrics.top_items_per_store, store_metrics.store_customer_counts,
                                   store_metrics.rank_stores_within_state,
                                   time_series.moving_average_net_paid_by_store])
def test_any_partition_count_gives_the_same_rows(spark, data_root, query):
    sf = f"{data_root}/sf0.01"
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append([tuple(r) for r in query(spark, sf).collect()])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(results[0], results[1])
