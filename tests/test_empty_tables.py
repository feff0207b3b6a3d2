"""Tests that queries without reference SQL also succeed and return no rows on empty tables."""

import pytest

from tagweave.plans import catalog

QUERIES = [
    query
    for query in catalog.queries().values()
    if not catalog.get_reference_sql(query)
]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0
