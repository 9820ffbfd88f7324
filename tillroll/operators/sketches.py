"""Mergeable one-pass summaries.

Heavy hitters use the Misra-Gries summary: each task keeps at most
`capacity` counters over its rows, in Arrow batches, and the per-task
summaries are merged by an ordinary grouped sum.  Every count is a lower
bound, short of the true count by at most rows / (capacity + 1).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_SUMMARY_SCHEMA = "item long, count long, rows long"


def _misra_gries(column: str, capacity: int):
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = counts.add(batch[column].value_counts(), fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"item": counts.index.astype("int64"),
                                "count": counts.to_numpy().astype("int64"), "rows": 0})
        yield pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [0], "rows": [rows]})
    return summarize


def heavy_hitter_summary(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """item, count (lower bound), rows: merged Misra-Gries counters of `column`.

    One row with a null item carries the total row count.  The summary is
    checkpointed, so it is computed in one pass over `df`.
    """
    checkpoint_root(df.sparkSession)
    per_task = df.select(column).mapInPandas(_misra_gries(column, capacity), _SUMMARY_SCHEMA)
    merged = per_task.groupBy("item").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    return merged.checkpoint()


def frequent_items(df: DataFrame, column: str, share: float, error: float = 0.0005) -> DataFrame:
    """Items on at least `share` of the rows, with estimated counts.

    The estimate is within error x rows of the truth; every item reaching the
    share is kept, and none below share - error is.
    """
    capacity = max(1, math.ceil(1.0 / error) - 1)
    summary = heavy_hitter_summary(df, column, capacity)
    rows = summary.where(F.col("item").isNull()).select(F.sum("rows")).scalar()
    slack = rows / F.lit(capacity + 1)
    return (summary.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(share) * rows - slack))
            .select(F.col("item").alias(column), "count"))
