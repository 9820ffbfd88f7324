"""Recommendations: rules on a small table, and hits on later purchases."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END
from tillroll.plans.recommend import recommend, recommend_items_to_customers
from tillroll.sources import tables


def test_short_lists_are_filled_and_own_items_left_out(spark):
    # made-up purchases: customer, ticket, item; 5 and 6 sell together, 1 sells best
    rows = [(1, 1, 5), (1, 1, 5), (2, 2, 5), (2, 2, 6), (3, 3, 5), (3, 3, 6), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1),
            (8, 8, 2),
            (9, None, 3), (9, 9, 1), (9, 9, 2), (9, 9, 5), (9, 9, 6)]
    sales = spark.createDataFrame(rows, "ss_customer_sk long, ss_ticket_number long, ss_item_sk long")
    found = defaultdict(list)
    for r in recommend(sales, 3).orderBy("customer_sk", "rank").collect():
        found[r.customer_sk].append(r.item_sk)
        assert len(found[r.customer_sk]) == r["rank"]
    assert found[1][0] == 6
    assert found[4][0] == 5
    assert 9 not in found  # owns every known item
    for customer in range(1, 9):
        own = {i for c, _, i in rows if c == customer}
        assert len(found[customer]) == 3 == len(set(found[customer]) - own)
    assert not recommend(sales.limit(0), 3).count()


def test_later_purchases_are_hit_far_more_often_than_by_chance(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    found = {(r.customer_sk, r.item_sk) for r in recommend_items_to_customers(spark, tables_dir).collect()}
    sales = tables.store_sales(spark, tables_dir).select("ss_customer_sk", "ss_item_sk", "ss_sold_date_sk").dropna()
    known, later = ({(r[0], r[1]) for r in sales.where(c).collect()} for c in
                    (F.col("ss_sold_date_sk") <= DEFAULT_END, F.col("ss_sold_date_sk") > DEFAULT_END))
    items, own = {i for _, i in known}, Counter(c for c, _ in known)
    new = {(c, i) for c, i in later - known if c in own and i in items}
    assert not found & known
    assert Counter(c for c, _ in found) == {c: min(10, len(items) - n) for c, n in own.items() if n < len(items)}
    assert len(found & new) >= 5 * sum(10 / (len(items) - own[c]) for c, _ in new)
