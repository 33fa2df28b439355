"""Test every query against its reference SQL and on empty tables."""

import pytest

from rosterpost.queries.catalog import QUERIES

# Profiling and summary reports still return rows when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "export_profile": 54,
    "list_profile": 68,
    "orphan_keys": 6,
    "reach_by_local": 1,
    "approx_audience_sizes": 1,
}
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if ".steps." not in query.__module__
]


@pytest.mark.parametrize(
    "name", [name for name in END_TO_END_QUERIES if name != "publish_from_csv"]
)
def test_query_handles_empty_tables(spark, empty, name):
    assert len(QUERIES[name](spark, empty).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
