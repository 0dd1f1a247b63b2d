"""Every job with reference SQL returns exactly what DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from kitchenlens.plans import fetching, page_feed, typed
from kitchenlens.plans.typed_sql import REFERENCE_SQL
from tests.compare import same_rows


def _job(name):
    for module in (typed, fetching, page_feed):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    ok, msg = same_rows(_job(name)(spark, small_dir), small_dir, REFERENCE_SQL[name])
    assert ok, msg
