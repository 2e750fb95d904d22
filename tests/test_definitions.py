"""Tests that every batch query with a SQL definition returns the same rows as that definition."""

import pytest

from postvigil import definitions
from postvigil.catalog import get_entry_points
from tests.support import assert_same_rows, run_sql_definition

BATCH_QUERIES = [
    name
    for name in get_entry_points()
    if name in definitions.names() and not name.startswith("stream_")
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    expected = run_sql_definition(data_dir, name)
    assert expected
    assert_same_rows(get_entry_points()[name](spark, data_dir), expected)
