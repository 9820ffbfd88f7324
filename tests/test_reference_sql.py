"""Every query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from tillroll.plans import (baskets, changes, deliveries, estimates, ingest, line_reports, load_merge, quality, refunds,
                            repairs, saved_ranking, segments, settling, store_metrics, text_key_reports, time_series,
                            typed_reports)
from tillroll.plans.reference_sql import all_reference_sql
from tests.conftest import assert_same_rows, duck_rows

MODULES = (line_reports, saved_ranking, typed_reports, ingest, load_merge, quality, store_metrics,
           time_series, baskets, estimates, text_key_reports, deliveries,
           segments, repairs, refunds, changes, settling)


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


BATCH = sorted(all_reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = query(name)(spark, tables_dir)
    columns, expected = duck_rows(tables_dir, all_reference_sql()[name])
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
