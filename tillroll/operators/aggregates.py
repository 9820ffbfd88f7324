"""Keyed sums and per-key reductions.

Spark plans every sum as a partial aggregate before the shuffle, so a hot key
(one store with a tenth of the lines) sends one partial row per task instead
of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: str | list[str], measure: str, alias: str | None = None,
           count_alias: str | None = None) -> DataFrame:
    """Exact sum of `measure` per key; optionally the row count too."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.sum(measure).alias(alias or measure)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def one_per_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """One row per non-null key with the greatest non-null value.

    Repeated dimension keys then never multiply the rows they join to.
    """
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key).agg(F.max(value).alias(alias or value)))
