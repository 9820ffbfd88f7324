"""Joins whose missing side takes default values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_defaults(left: DataFrame, right: DataFrame, on: str | list[str],
                       defaults: dict[str, object], how: str = "full") -> DataFrame:
    """Equi-join on `on`; a null in a column of `defaults` becomes its default.

    With how='full' every key from either side yields a row.  Both inputs
    should hold one row per key (aggregate first), so the join neither
    multiplies rows nor has to shuffle more than one row per key; when both
    sides are already hash-partitioned on the key, the join reuses that.
    """
    joined = left.join(right, on=on, how=how)
    fills = [F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
             for c in joined.columns]
    return joined.select(*fills)
