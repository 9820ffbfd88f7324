"""Splitting raw delimited lines and parsing their fields.

Everything here returns a Column, so the work stays inside whole-stage code
generation; no Python runs per row.

A raw line loses one trailing carriage return and is split at every '|'.
Field i (from 0) is null when it is empty or absent, so short lines simply
yield nulls for their missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lenient forms, used by the reports and the loaders.  "Blanks" are spaces and
# tabs.  An integer is an optional sign and ASCII digits; money is such a
# number with at most two decimal places.
INTEGER_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"
MONEY_TEXT = r"^[ \t]*[+-]?[0-9]+(\.[0-9]{0,2})?[ \t]*\z"

# Strict forms: what a plain integer or floating-point parser accepts.  An
# integer has no blanks at all; a decimal literal may carry a sign, a point,
# an exponent and a trailing d or f, or be NaN or Infinity, with blanks at the
# ends.
STRICT_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
STRICT_FLOAT_TEXT = (
    r"^[ \t]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))[ \t]*\z"
)

# Money is summed as a wide decimal, so no realistic total overflows.
WIDE_MONEY = T.DecimalType(18, 2)


def clean_line(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def split_fields(line: Column | str) -> Column:
    """The cleaned line split at every '|', keeping empty trailing pieces."""
    return F.split(clean_line(line), r"\|", -1)


def field(fields: Column | str, index: int) -> Column:
    """Field `index` of a split line; null when empty or absent."""
    return F.nullif(F.get(_col(fields), F.lit(index)), F.lit(""))


def is_blank(line: Column | str) -> Column:
    """True for a line that is empty or holds only blanks once cleaned."""
    return F.trim(clean_line(line)) == ""


def parse_integer(text: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Lenient integer: optional sign and digits, blanks allowed at the ends.

    Null when the text has another form or does not fit `dtype`.  Spark's
    cast itself ignores the surrounding blanks.
    """
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parse_money(text: Column | str, dtype: T.DecimalType = WIDE_MONEY) -> Column:
    """Lenient money: an integer with at most two decimals, as an exact decimal.

    Null when the text has another form or does not fit `dtype`.
    """
    text = _col(text)
    return F.when(text.rlike(MONEY_TEXT), text.try_cast(dtype))


def parse_date(text: Column | str) -> Column:
    """A YYYY-MM-DD date, null for any other form or an impossible date."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def is_strict_integer(text: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Whether a strict integer parser accepts the text for `dtype`."""
    text = _col(text)
    return text.rlike(STRICT_INTEGER_TEXT) & text.try_cast(dtype).isNotNull()


def is_strict_float(text: Column | str) -> Column:
    """Whether a strict floating-point parser accepts the text."""
    return _col(text).rlike(STRICT_FLOAT_TEXT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_fields(lines, indices: dict[str, int], keep: list[str]):
    """`keep` columns plus the named field texts of each line, split once.

    The line is split in one projection and the fields taken in the next.
    The row then passes through a one-element inline, which keeps filters
    written on the parsed fields from being pushed down past the split,
    where Catalyst would repeat the split and every parse inside one
    predicate.
    """
    staged = lines.select(*keep, split_fields("line").alias("_parts"))
    texts = [field("_parts", index).alias(name) for name, index in indices.items()]
    extra = [F.size("_parts").alias("_pieces")] if "_pieces" not in indices else []
    row = F.struct(*[F.col(c) for c in keep], *texts, *extra)
    return staged.select(F.inline(F.array(row)))
