"""Stacking several sources into one keyed stream of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL of the frames by column name, each row labelled with its source.

    Columns missing from a frame are null in its rows.
    """
    tagged = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
