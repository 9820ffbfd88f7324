"""Number and date forms end where the text ends."""

from __future__ import annotations

from tillroll.functions import text


def test_line_ends_are_no_part_of_a_number_or_date(spark):
    texts = [("5",), ("5\r",), ("5\n",), ("2000-01-01",), ("2000-01-01\r",)]
    found = spark.createDataFrame(texts, "t string").select(
        text.parse_integer("t"), text.parse_money("t").cast("int"), text.is_strict_integer("t"),
        text.is_strict_float("t"), text.parse_date("t").cast("string")).collect()
    bad = (None, None, False, False, None)
    number, date = (5, 5, True, True, None), (None, None, False, False, "2000-01-01")
    assert [tuple(r) for r in found] == [number, bad, bad, date, bad]
