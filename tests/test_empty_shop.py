"""Test that queries return empty results rather than failing when the source tables are empty."""

from __future__ import annotations

import pytest

from tests.awkward_shop import write_raw_tables
from tests.support import running_queries
from tillhouse.queries import all_queries

# These queries return one row per rule, source or column, even on empty input.
FIXED_ROW_COUNTS = {
    "dq_report": 4,
    "sources_watermark_advance": 3,
    "approx_bronze_profile": 24,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_raw_tables(tmp_path_factory.mktemp("empty"), {})
    with running_queries(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
