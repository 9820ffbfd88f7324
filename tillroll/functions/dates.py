"""Date keys (Julian day numbers), calendar parts and the sales periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.constants import PERIOD_BOUNDS, PERIOD_LABELS, UNIX_EPOCH_DAY_KEY


def date_of_key(key: Column | str) -> Column:
    """Calendar date of a date key: 1970-01-01 plus (key - 2440588) days."""
    return F.date_from_unix_date((_col(key) - F.lit(UNIX_EPOCH_DAY_KEY)).cast("int"))


def key_of_date(date: Column | str) -> Column:
    """Date key of a calendar date."""
    return (F.unix_date(_col(date)) + F.lit(UNIX_EPOCH_DAY_KEY)).cast("bigint")


def iso_weekday(date: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(date)) + F.lit(1)).cast("int")


def period_of(key: Column | str) -> Column:
    """Sales period 0 to 4 of a date key."""
    key = _col(key)
    expr = F.when(key < F.lit(PERIOD_BOUNDS[0]), F.lit(0))
    for index, bound in enumerate(PERIOD_BOUNDS[1:], start=1):
        expr = expr.when(key < F.lit(bound), F.lit(index))
    return expr.otherwise(F.lit(len(PERIOD_BOUNDS))).cast("int")


def period_label(period: Column | str) -> Column:
    """Label of a sales period."""
    period = _col(period)
    expr = F.when(period == F.lit(0), F.lit(PERIOD_LABELS[0]))
    for index, label in enumerate(PERIOD_LABELS[1:], start=1):
        expr = expr.when(period == F.lit(index), F.lit(label))
    return expr


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def load_day_key(ts: Column | str) -> Column:
    """Date key (Julian day number) of a timestamp's UTC date."""
    return (F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)) + F.lit(UNIX_EPOCH_DAY_KEY)).cast("bigint")
