"""Report runs that save their whole aggregate and continue from it.

A ranking run first writes the whole per-key aggregate as text; the ranking
is then computed from those saved lines alone, so a run stopped after the
aggregate resumes without rescanning the sales lines.  The daily totals are
saved as one folder per sales period, so a read of one period lists and
reads only that period's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START
from tillroll.plans.line_reports import STORE_NET_PAID, daily_totals_by_period, line_totals, rank_saved_totals
from tillroll.session import scratch_path
from tillroll.sources import tables
from tillroll.operators.periods import write_by_period
from tillroll.sources.sinks import write_tsv


def save_store_totals(spark: SparkSession, tables_dir: str, path: str, start: int, end: int) -> None:
    """Write the whole per-store aggregate of the raw lines as 'store<TAB>total' lines."""
    lines = tables.store_sales_text(spark, tables_dir)
    write_tsv(line_totals(lines, STORE_NET_PAID, start, end), path)


def resume_store_ranking(spark: SparkSession, totals_path: str, out_path: str, k: int = DEFAULT_K) -> DataFrame:
    """Rank saved 'store<TAB>total' lines without the sales lines; write the ranking as ordered TSV.

    Fails when `out_path` exists.
    """
    ranking = rank_saved_totals(spark, totals_path, STORE_NET_PAID, k)
    write_tsv(ranking, out_path, ordered=True)
    return ranking


def rank_saved_store_totals(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                            start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Save the per-store totals, then rank them from the saved text only."""
    path = scratch_path(spark, "store-totals")
    save_store_totals(spark, tables_dir, path, start, end)
    return resume_store_ranking(spark, path, f"{path}-ranking", k)


def daily_totals_split_by_period(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                 end: int = DEFAULT_END) -> DataFrame:
    """Daily net paid including tax from raw lines, saved as one folder per period and read back."""
    path = scratch_path(spark, "daily-totals-by-period")
    lines = tables.store_sales_text(spark, tables_dir)
    totals = daily_totals_by_period(lines, start, end)
    write_by_period(totals, path)
    return spark.read.schema(totals.schema).parquet(path).select("date_sk", "net_paid_inc_tax", "period")
