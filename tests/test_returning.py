"""Chances to buy again: order and level on later purchases, and histories too short to learn from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END
from tillroll.plans.returning import HORIZON, return_probabilities
from tillroll.sources import tables

SALES = "ss_customer_sk long, ss_ticket_number long, ss_sold_date_sk long"


def ordered_share(scores: dict, returned: set) -> float:
    """Share of (returning, staying away) pairs that the scores put in order; equal scores count half."""
    yes, no = ([s for c, s in scores.items() if (c in returned) is kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("end", [DEFAULT_END, DEFAULT_END + 400])
def test_later_purchases_follow_the_probabilities(spark, data_root, end):
    sales = tables.store_sales(spark, f"{data_root}/sf0.1").select(
        "ss_customer_sk", "ss_ticket_number", "ss_sold_date_sk").dropna()
    known = sales.where(F.col("ss_sold_date_sk") <= end)
    later = sales.where(F.col("ss_sold_date_sk").between(end + 1, end + HORIZON))
    tickets = dict(known.groupBy("ss_customer_sk").agg(F.count_distinct("ss_ticket_number")).collect())
    returned = {r[0] for r in later.select("ss_customer_sk").distinct().collect()} & set(tickets)
    found = dict(return_probabilities(sales, end).collect())
    assert found.keys() == tickets.keys()
    assert ordered_share(found, returned) >= ordered_share(tickets, returned) - 0.02
    share = len(returned) / len(tickets)
    assert 2 / 3 * share <= sum(found.values()) / len(found) <= 3 / 2 * share
    assert found == pytest.approx(dict(return_probabilities(known, end).collect()))  # the future has no say


def test_customers_with_little_history_get_a_probability(spark):
    # made-up purchases, all within the last period, with repeats and gaps
    rows = [(1, 1, 1000), (1, 1, 1000), (2, 2, 990), (None, 3, 990), (3, 4, None), (4, 5, 1001)]
    found = dict(return_probabilities(spark.createDataFrame(rows, SALES), 1000).collect())
    assert found == {1: 0.5, 2: 0.5}
    assert not return_probabilities(spark.createDataFrame([], SALES), 1000).count()
